"""Table health and data quality audits."""
