WITH scored AS (
    SELECT *, TIMESTAMPTZ '2025-01-22 00:10:00+00' AS run_time FROM ({{daily_scores}})
)
SELECT window_start, window_end, feature, region, event_count_zscore, latency_zscore,
       run_time AS escalated_at, NULL::TIMESTAMPTZ AS replayed_at
FROM scored
ANTI JOIN (SELECT * FROM alert_log WHERE escalated_at IS NOT NULL) USING (window_start, feature, region)
WHERE event_count_zscore >= 3.5 OR latency_zscore >= 3.5
UNION ALL
SELECT window_start, window_end, feature, region, event_count_zscore, latency_zscore, NULL, run_time
FROM scored
WHERE is_anomaly AND window_start::DATE = DATE '2025-01-20'
UNION ALL
SELECT window_start, window_end, feature, region, NULL, NULL, escalated_at, replayed_at
FROM alert_log
