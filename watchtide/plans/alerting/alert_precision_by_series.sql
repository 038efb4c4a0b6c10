WITH windows AS (
    SELECT DISTINCT feature, region, window_start,
           EXISTS (SELECT 1 FROM incident_labels l
                   WHERE l.feature = a.feature AND l.region = a.region
                     AND l.started_at <= a.window_start AND a.window_start < l.ended_at) AS labelled
    FROM alert_log a
    WHERE escalated_at IS NOT NULL
)
SELECT feature, region, count(*) AS escalated_windows, count(*) FILTER (NOT labelled) AS false_alarms,
       avg(labelled::INTEGER) AS alert_precision, max(window_start) FILTER (NOT labelled) AS last_false_alarm
FROM windows
GROUP BY ALL
