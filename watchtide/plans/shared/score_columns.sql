avg(events_count) OVER baseline AS mean_events,
stddev_samp(events_count) OVER baseline AS std_events,
avg(p95_latency_ms) OVER baseline AS mean_latency,
stddev_samp(p95_latency_ms) OVER baseline AS std_latency,
abs(events_count - mean_events) / nullif(std_events, 0) AS event_count_zscore,
abs(p95_latency_ms - mean_latency) / nullif(std_latency, 0) AS latency_zscore,
event_count_zscore > 3 OR latency_zscore > 3 AS is_anomaly
