SELECT *, (p95_latency_ms - avg(p95_latency_ms) OVER series)
          / nullif(stddev_samp(p95_latency_ms) OVER series, 0) AS latency_zscore
FROM (SELECT {{gold_columns}} FROM ({{silver}})
      WHERE feature IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY feature, region)
QUALIFY latency_zscore > 3
