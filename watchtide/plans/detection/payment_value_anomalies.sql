WITH silver AS ({{silver}}),
paid AS (SELECT * FROM silver WHERE event_type = 'payment' AND isfinite(value) AND value > 0),
grid AS (
    SELECT unnest((SELECT list(DISTINCT event_hour) FROM silver)) AS window_start, region
    FROM (SELECT DISTINCT region FROM paid)
),
totals AS (
    SELECT window_start, grid.region, count(value) AS payments, coalesce(sum(value), 0) AS total_value
    FROM grid LEFT JOIN paid ON event_hour = window_start AND paid.region IS NOT DISTINCT FROM grid.region
    GROUP BY ALL
)
SELECT *, avg(total_value) OVER (PARTITION BY region) AS mean_value,
       stddev_samp(total_value) OVER (PARTITION BY region) AS std_value,
       (total_value - mean_value) / nullif(std_value, 0) AS zscore,
       coalesce(abs(zscore) > 3, false) AS is_anomaly
FROM totals
