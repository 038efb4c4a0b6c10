SELECT session_id, first(user_id ORDER BY event_time, event_id) FILTER (user_id IS NOT NULL) AS user_id,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       first(feature ORDER BY event_time, event_id) AS entry_feature,
       last(feature ORDER BY event_time, event_id) AS exit_feature,
       count(*) AS events, count(DISTINCT feature) AS features, count(*) FILTER (event_type = 'error') AS errors,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (event_type = 'payment') > 0 AS has_payment
FROM ({{silver}})
WHERE session_id IS NOT NULL
GROUP BY session_id
