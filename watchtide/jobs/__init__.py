"""Batch jobs that read and write tables. All of them are safe to rerun."""
