WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM ({{silver}})
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS last_event_time, count(*) AS events,
       count(*) FILTER (event_type = 'error') AS errors, count(*) FILTER (event_type = 'payment') AS payments,
       avg(latency_ms) AS avg_latency_ms
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked)
GROUP BY user_id, visit
HAVING last_event_time + INTERVAL 40 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) FROM marked)
