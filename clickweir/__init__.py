"""Batch and streaming clickstream analytics on Apache Spark."""
