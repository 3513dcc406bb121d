"""Reusable operators: dense numbering, size-checked joins, top-k, checks."""
