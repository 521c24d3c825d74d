"""Structured Streaming jobs for the clickstream topic."""
