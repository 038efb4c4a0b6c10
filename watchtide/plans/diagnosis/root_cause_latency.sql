WITH tagged AS (
    SELECT * FROM ({{dimension_values}}) WHERE dimension IN ('region', 'feature', 'os', 'app_version')
),
slow AS (
    SELECT event_hour, count(*) AS hour_events, avg(latency_ms) AS mean
    FROM tagged WHERE dimension = 'os' GROUP BY event_hour
    QUALIFY mean > avg(mean) OVER () + 3 * nullif(stddev_samp(mean) OVER (), 0)
),
base AS (
    SELECT dimension, dimension_value, count(*) / (SELECT count(*) FROM silver_events) AS base_share,
           avg(latency_ms) AS base_latency
    FROM tagged GROUP BY dimension, dimension_value
)
SELECT s.event_hour AS window_start, b.dimension, b.dimension_value,
       count(latency_ms) / hour_events AS hour_share, avg(latency_ms) AS hour_latency, base_share, base_latency,
       coalesce(hour_share * (hour_latency - base_latency), 0) AS slowdown_ms,
       (hour_share - base_share) * (base_latency - (SELECT avg(metrics.latency_ms) FROM silver_events)) AS mix_ms
FROM (SELECT *, unnest((SELECT list(event_hour) FROM slow)) AS event_hour FROM base) b
JOIN slow s ON s.event_hour = b.event_hour
LEFT JOIN tagged t
  ON t.event_hour = s.event_hour AND t.dimension = b.dimension
 AND t.dimension_value IS NOT DISTINCT FROM b.dimension_value
GROUP BY s.event_hour, b.dimension, b.dimension_value, hour_events, base_share, base_latency
