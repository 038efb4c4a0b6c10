"""Detectors for what a plain z-score misses: daily seasonality, masking, drift, rates and releases."""
