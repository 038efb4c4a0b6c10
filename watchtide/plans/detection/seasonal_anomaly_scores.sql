WITH gold AS (SELECT *, hour(window_start) AS clock_hour, window_start::DATE AS day FROM ({{named_gold}})),
baselines AS (
    SELECT feature, region, clock_hour, slots.day, count(*) AS baseline_rows,
           avg(events_count) AS expected_events, stddev_samp(events_count) AS std_events,
           avg(p95_latency_ms) AS expected_latency, stddev_samp(p95_latency_ms) AS std_latency
    FROM (SELECT DISTINCT feature, region, clock_hour, day FROM gold) slots
    JOIN gold past USING (feature, region, clock_hour)
    WHERE past.day < slots.day
    GROUP BY feature, region, clock_hour, slots.day
)
SELECT window_start, feature, region, baseline_rows, expected_events, expected_latency,
       (events_count - expected_events) / nullif(std_events, 0) AS event_count_zscore,
       (p95_latency_ms - expected_latency) / nullif(std_latency, 0) AS latency_zscore,
       abs(event_count_zscore) > 3 OR abs(latency_zscore) > 3 AS is_anomaly
FROM gold JOIN baselines USING (feature, region, clock_hour, day)
WHERE baseline_rows >= 15
