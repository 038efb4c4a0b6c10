"""Anomaly detection for minute metrics, hourly metrics and releases."""
