WITH baselines AS (
    SELECT feature, region, count(*) AS n,
           avg(events_count) AS mean_events, stddev_samp(events_count) AS std_events,
           avg(p95_latency_ms) AS mean_latency, stddev_samp(p95_latency_ms) AS std_latency
    FROM gold_metrics
    WHERE window_start < TIMESTAMPTZ '2025-01-20 00:00:00+00'
    GROUP BY ALL
)
SELECT window_start, feature, region, coalesce(n, 0) AS baseline_rows,
       abs(events_count - mean_events) / nullif(std_events, 0) AS event_count_zscore,
       abs(p95_latency_ms - mean_latency) / nullif(std_latency, 0) AS latency_zscore,
       event_count_zscore > 3 OR latency_zscore > 3 AS is_anomaly
FROM ({{named_gold}}) LEFT JOIN baselines USING (feature, region)
WHERE window_start >= TIMESTAMPTZ '2025-01-20 00:00:00+00'
