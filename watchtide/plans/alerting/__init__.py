"""Alert generation and noise reduction."""
