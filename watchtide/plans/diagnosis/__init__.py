"""Root cause and impact analysis for anomalies."""
