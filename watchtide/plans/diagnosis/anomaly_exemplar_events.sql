SELECT window_start, w.feature, w.region,
       row_number() OVER (PARTITION BY window_start, w.feature, w.region
                          ORDER BY latency_ms DESC, event_id)::INTEGER AS slow_rank,
       p95_latency_ms, latency_zscore, event_id, user_id, os, app_version, latency_ms
FROM ({{slow_minutes}}) w
JOIN ({{silver}}) e ON event_minute = window_start AND e.feature = w.feature AND e.region = w.region
QUALIFY slow_rank <= 3
