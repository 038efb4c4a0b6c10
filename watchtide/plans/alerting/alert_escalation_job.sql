SELECT * EXCLUDE (mean_events, std_events, mean_latency, std_latency, is_anomaly),
       TIMESTAMPTZ '2025-01-22 00:10:00+00' AS escalated_at
FROM ({{daily_scores}})
ANTI JOIN (SELECT * FROM alert_log WHERE escalated_at IS NOT NULL) USING (window_start, feature, region)
WHERE event_count_zscore >= 3.5 OR latency_zscore >= 3.5
