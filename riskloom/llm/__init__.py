"""Preparing training text for language models: filters, deduplication, scoring and mixing."""
