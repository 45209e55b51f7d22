"""Scans, sinks and gates over the raw and derived tables."""
