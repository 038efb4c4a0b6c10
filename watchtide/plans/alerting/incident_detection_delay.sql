SELECT incident_id, kind,
       CASE WHEN l.feature IS NULL OR l.region IS NULL OR (ended_at > started_at) IS NOT TRUE THEN 'invalid'
            WHEN count(window_start) > 0 THEN 'detected'
            ELSE 'missed' END AS status,
       count(DISTINCT window_start) AS alerted_windows, min(escalated_at) AS first_escalated_at,
       (epoch_us(first_escalated_at) - epoch_us(started_at)) / 6e7 AS delay_minutes
FROM incident_labels l
LEFT JOIN alert_log a
  ON a.feature = l.feature AND a.region = l.region AND escalated_at IS NOT NULL
 AND window_start >= started_at AND window_start < ended_at
GROUP BY incident_id, kind, l.feature, l.region, started_at, ended_at
