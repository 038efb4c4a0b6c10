"""Ingestion from the topic into the bronze and silver tables."""
