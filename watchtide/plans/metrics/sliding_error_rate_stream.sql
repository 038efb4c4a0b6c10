SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, feature, count(*) AS events,
       count(*) FILTER (event_type = 'error') AS errors, errors / count(*) AS error_rate,
       count(*) FILTER (latency_ms >= 2000) AS slow_events
FROM (SELECT *, event_minute - to_minutes(unnest(range(5))) AS window_start FROM ({{silver}}))
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM silver_events)
GROUP BY window_start, feature
