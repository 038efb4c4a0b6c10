WITH marked AS (
    SELECT *, coalesce(window_start > lag(window_start) OVER in_order + INTERVAL 10 MINUTE, true) AS opens
    FROM alert_log
    WINDOW in_order AS (PARTITION BY feature, region ORDER BY window_start)
)
SELECT feature, region, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 MINUTE AS episode_end,
       count(DISTINCT window_start) AS windows,
       date_diff('minute', episode_start, episode_end) AS duration_minutes,
       min(escalated_at) AS first_escalated_at
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY feature, region ORDER BY window_start) AS episode
      FROM marked)
GROUP BY feature, region, episode
