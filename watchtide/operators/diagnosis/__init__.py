"""Anomaly diagnosis: root cause attribution by dimension, user impact and correlated failures."""
