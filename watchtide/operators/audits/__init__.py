"""Data quality reports on malformed, duplicate, late-arriving and stale data."""
