WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_start) OVER in_order + INTERVAL 10 MINUTE, true) AS opens
    FROM ({{slow_minutes}})
    WINDOW in_order AS (PARTITION BY feature, region ORDER BY window_start)
),
episodes AS (
    SELECT feature, region, min(window_start) AS episode_start, max(window_end) AS episode_end,
           count(*) AS slow_windows
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY feature, region ORDER BY window_start) AS episode
          FROM marked)
    GROUP BY feature, region, episode
)
SELECT p.*, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_type = 'error') AS errors, max(latency_ms) AS max_latency_ms
FROM episodes p
JOIN ({{silver}}) e
  ON e.feature = p.feature AND e.region = p.region AND event_time >= episode_start AND event_time < episode_end
GROUP BY ALL
