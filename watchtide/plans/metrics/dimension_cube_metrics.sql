SELECT event_date,
       coalesce(nullif(concat_ws(',', CASE WHEN grouping(feature) = 0 THEN 'feature' END,
                                      CASE WHEN grouping(region) = 0 THEN 'region' END,
                                      CASE WHEN grouping(os) = 0 THEN 'os' END), ''), 'all') AS grouped_by,
       feature, region, os, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'error') AS errors, avg(latency_ms) AS avg_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM ({{silver}})
GROUP BY event_date, CUBE (feature, region, os)
