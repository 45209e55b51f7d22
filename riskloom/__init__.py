"""riskloom: rare-event risk analytics on dated tables, as Spark DataFrame jobs.

The library turns raw, text-typed event reports into a clean labelled base,
profiles rates with honest uncertainty, builds chronological model inputs,
evaluates frozen scores, calibrates them and validates new records before
scoring. Every operator takes and returns Spark DataFrames, so the work is
partitioned and shuffled by Spark rather than pulled onto one machine.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
