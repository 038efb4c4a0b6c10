SELECT window_start, window_end, feature, region, minutes AS event_count, mean_of_means AS avg_latency_ms
FROM ({{gold_hours}})
