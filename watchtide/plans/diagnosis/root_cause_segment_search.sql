WITH segments AS (
    SELECT event_hour AS window_start, feature, region, os, app_version, count(*) AS events,
           count(*) FILTER (latency_ms >= 2000) AS slow_events,
           4 - bit_count(grouping(feature, region, os, app_version)) AS conditions
    FROM ({{silver}})
    GROUP BY event_hour, CUBE (feature, region, os, app_version)
    HAVING list_count([feature, region, os, app_version]) = conditions
),
qualifying AS (
    SELECT s.*, whole.events - s.events AS other_events, whole.slow_events - s.slow_events AS other_slow_events
    FROM segments s JOIN segments whole ON whole.window_start = s.window_start AND whole.conditions = 0
    WHERE s.conditions BETWEEN 1 AND 3 AND s.slow_events >= 3 AND other_events > 0
      AND s.slow_events * other_events >= 3 * other_slow_events * s.events
)
SELECT * EXCLUDE (conditions), slow_events * other_events / nullif(other_slow_events * events, 0) AS risk_ratio
FROM qualifying q
WHERE NOT EXISTS (
    SELECT 1 FROM qualifying w
    WHERE w.window_start = q.window_start AND w.conditions < q.conditions
      AND (w.feature IS NULL OR w.feature = q.feature) AND (w.region IS NULL OR w.region = q.region)
      AND (w.os IS NULL OR w.os = q.os) AND (w.app_version IS NULL OR w.app_version = q.app_version)
)
