"""Tokenize documents and pack them into fixed-length sequences."""
