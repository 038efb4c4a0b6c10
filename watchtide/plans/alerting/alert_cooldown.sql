WITH RECURSIVE windows AS (
    SELECT DISTINCT feature, region, window_start FROM alert_log WHERE escalated_at IS NOT NULL
),
notifying AS (
    SELECT feature, region, min(window_start) AS window_start FROM windows GROUP BY ALL
    UNION ALL
    SELECT w.feature, w.region, min(w.window_start)
    FROM notifying n JOIN windows w USING (feature, region)
    WHERE w.window_start >= n.window_start + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT feature, region, n.window_start, count(*) - 1 AS suppressed,
       nullif(max(w.window_start), n.window_start) AS last_suppressed_start
FROM notifying n JOIN windows w USING (feature, region)
WHERE w.window_start >= n.window_start AND w.window_start < n.window_start + INTERVAL 30 MINUTE
GROUP BY feature, region, n.window_start
