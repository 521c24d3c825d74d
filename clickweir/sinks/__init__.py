"""Sinks for date-partitioned tables and versioned tables updated by streaming queries."""
