"""PII and secret detection. Executors run only native Spark expressions."""
