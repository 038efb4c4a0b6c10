SELECT feature, region, os, event_minute AS window_start, count(*) AS events_count,
       count(*) FILTER (event_type = 'error') AS errors, avg(latency_ms) AS avg_latency_ms,
       max(event_time) AS last_event_time
FROM ({{silver}})
GROUP BY feature, region, os, event_minute
QUALIFY event_minute = max(event_minute) OVER (PARTITION BY feature, region, os)
