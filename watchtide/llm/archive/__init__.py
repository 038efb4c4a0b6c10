"""Write and read pages as WARC records in seekable Zstandard bundles."""
