event_minute AS window_start, event_minute + INTERVAL 1 MINUTE AS window_end, feature, region,
count(*) AS events_count, avg(latency_ms) AS avg_latency_ms,
quantile_disc(latency_ms, 0.95) AS p95_latency_ms
