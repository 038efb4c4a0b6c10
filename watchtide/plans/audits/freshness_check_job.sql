SELECT *, (epoch_us(TIMESTAMPTZ '2025-01-22 00:05:00+00') - epoch_us(max_event_time)) / 6e7 AS age_minutes,
       CASE WHEN age_minutes IS NULL THEN 'empty' WHEN age_minutes > 15 THEN 'stale' ELSE 'healthy' END AS status
FROM (
    SELECT 'BRONZE' AS layer, max(event_time) AS max_event_time FROM bronze_events
    UNION ALL SELECT 'SILVER', max(event_time) FROM silver_events
    UNION ALL SELECT 'GOLD', max(window_end) FROM gold_metrics
)
