"""Incremental pipelines over appended account and address rows."""
