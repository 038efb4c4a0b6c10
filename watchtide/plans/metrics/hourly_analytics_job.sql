SELECT event_hour AS window_start, event_hour + INTERVAL 1 HOUR AS window_end, feature, region,
       count(*) AS event_count, avg(latency_ms) AS avg_latency_ms
FROM ({{silver}})
GROUP BY ALL
