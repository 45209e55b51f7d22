"""DataFrame operators: cleaning, profiling, metrics, features, calibration and more.

Each operator takes DataFrames and returns a DataFrame; none collects rows.
"""
