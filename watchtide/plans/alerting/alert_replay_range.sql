SELECT window_start, window_end, feature, region, event_count_zscore, latency_zscore,
       NULL::TIMESTAMPTZ AS escalated_at, TIMESTAMPTZ '2025-01-22 00:10:00+00' AS replayed_at,
       'replay' AS alert_source
FROM ({{daily_scores}})
WHERE is_anomaly AND window_start::DATE = DATE '2025-01-20'
UNION ALL
SELECT window_start, window_end, feature, region, NULL, NULL, escalated_at, replayed_at,
       CASE WHEN escalated_at IS NOT NULL THEN 'escalation' WHEN replayed_at IS NOT NULL THEN 'replay' END
FROM alert_log
