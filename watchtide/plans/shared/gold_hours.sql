SELECT gold_hour AS window_start, gold_hour + INTERVAL 1 HOUR AS window_end, feature, region,
       sum(events_count)::BIGINT AS event_count,
       sum(g.avg_latency_ms * events_count) / sum(events_count) AS avg_latency_ms,
       count(*) AS minutes, avg(g.avg_latency_ms) AS mean_of_means
FROM (SELECT *, date_trunc('hour', window_start) AS gold_hour FROM gold_metrics) g
GROUP BY gold_hour, feature, region
