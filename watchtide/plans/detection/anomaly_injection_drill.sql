WITH altered AS (
    SELECT event_minute, feature, region, k > 0 AND k % 25 = 0 AS injected,
           CASE WHEN injected THEN 2000 + k % 3001 ELSE latency_ms END AS latency_ms
    FROM (SELECT *, row_number() OVER (ORDER BY event_time, event_id) - 1 AS k FROM ({{silver}}))
    WHERE feature IS NOT NULL AND region IS NOT NULL
),
gold AS (
    SELECT {{gold_columns}}, count(*) FILTER (injected) AS planted FROM altered GROUP BY ALL
)
SELECT feature, region, count(*) AS windows, sum(planted)::BIGINT AS injected_events,
       count(*) FILTER (planted > 0) AS injected_windows,
       count(*) FILTER (planted > 0 AND round(latency_zscore, 6) > 3) AS detected_windows,
       count(*) FILTER (planted > 0 AND round(latency_zscore, 6) >= 3.5) AS escalated_windows,
       count(*) FILTER (planted = 0 AND round(latency_zscore, 6) > 3) AS other_flagged_windows,
       detected_windows / nullif(injected_windows, 0) AS detection_rate
FROM (SELECT *, {{score_columns}} FROM gold WINDOW baseline AS (PARTITION BY feature, region))
GROUP BY feature, region
