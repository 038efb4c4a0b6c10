"""Structured Streaming jobs.

Every ``start_*`` function takes a source, a sink table and a checkpoint directory, and returns the
running query. With a trigger interval (``every``) the query runs until stopped; otherwise it
processes all available input and terminates. A restarted query resumes from its checkpoint.
"""
