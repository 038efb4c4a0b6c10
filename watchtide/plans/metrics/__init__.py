"""Aggregation and maintenance of minute, hourly and daily metrics."""
