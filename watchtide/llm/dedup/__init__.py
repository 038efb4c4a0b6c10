"""Corpus deduplication at the byte string, word passage and document level."""
