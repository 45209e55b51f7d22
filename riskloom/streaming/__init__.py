"""Incremental jobs: Structured Streaming over tables that grow in load order."""
