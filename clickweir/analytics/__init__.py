"""Batch analytics on stored clickstream data. Each analysis takes a DataFrame and returns a DataFrame."""
