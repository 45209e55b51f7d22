"""Scalar Column expressions: text parsing, recoding and interval arithmetic."""
