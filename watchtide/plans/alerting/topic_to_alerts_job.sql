WITH silver AS (
    SELECT *, date_trunc('minute', event_time) AS event_minute
    FROM ({{decoded}})
    WHERE is_valid AND copy_number = 1
),
gold AS (
    SELECT {{gold_columns}}
    FROM silver
    WHERE event_minute + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM silver)
      AND feature IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_events, std_events, mean_latency, std_latency, is_anomaly),
       TIMESTAMPTZ '2025-01-22 00:10:00+00' AS escalated_at
FROM (SELECT *, {{score_columns}} FROM gold WINDOW baseline AS (PARTITION BY feature, region))
WHERE event_count_zscore >= 3.5 OR latency_zscore >= 3.5
