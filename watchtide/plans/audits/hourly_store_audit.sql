SELECT coalesce(g.window_start, s.window_start) AS window_start,
       coalesce(g.feature, s.feature) AS feature, coalesce(g.region, s.region) AS region,
       g.minutes, g.mean_of_means, g.event_count, g.avg_latency_ms,
       s.event_count AS stored_count, s.avg_latency_ms AS stored_latency_ms,
       CASE WHEN s.window_start IS NULL THEN 'missing'
            WHEN g.window_start IS NULL THEN 'orphan'
            WHEN s.event_count = g.event_count AND abs(s.avg_latency_ms - g.avg_latency_ms) <= 0.001 THEN 'equal'
            ELSE 'differs' END AS status
FROM ({{gold_hours}}) g
FULL JOIN hourly_store s
  ON g.window_start = s.window_start
 AND g.feature IS NOT DISTINCT FROM s.feature AND g.region IS NOT DISTINCT FROM s.region
