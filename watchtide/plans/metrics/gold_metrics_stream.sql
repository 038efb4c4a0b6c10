-- Exact here; the stream's p95 may be a few ranks off in windows of 10,000 events or more.
SELECT {{gold_columns}}
FROM ({{silver}})
WHERE event_minute + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM silver_events)
GROUP BY ALL
