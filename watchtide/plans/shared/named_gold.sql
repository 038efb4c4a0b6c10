SELECT * FROM gold_metrics WHERE feature IS NOT NULL AND region IS NOT NULL
