WITH releases AS (
    SELECT os, app_version, count(*) AS events, quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
           avg(ln(1.0 + latency_ms)) AS m, var_samp(ln(1.0 + latency_ms)) / count(*) AS v
    FROM ({{silver}})
    WHERE os IS NOT NULL AND regexp_full_match(app_version, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}')
    GROUP BY ALL
)
SELECT os, app_version, lag(app_version) OVER in_order AS previous_version, events, p95_latency_ms,
       lag(p95_latency_ms) OVER in_order AS previous_p95_ms,
       (m - lag(m) OVER in_order) / nullif(sqrt(v + lag(v) OVER in_order), 0) AS zscore,
       coalesce(zscore > 3, false) AS is_regression
FROM releases
WINDOW in_order AS (PARTITION BY os ORDER BY string_split(app_version, '.')::INTEGER[], app_version)
