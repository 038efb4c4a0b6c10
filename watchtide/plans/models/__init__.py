"""Explainable models trained on the lakehouse tables."""
