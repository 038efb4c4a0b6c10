WITH levels AS (
    SELECT *, ln(1 + p95_latency_ms::DOUBLE) AS level FROM ({{named_gold}})
), divisions AS (
    SELECT feature, region, shifted_at,
           count(*) FILTER (window_start < shifted_at) AS rows_before,
           count(*) FILTER (window_start >= shifted_at) AS rows_after,
           avg(level) FILTER (window_start < shifted_at) AS mean_before,
           avg(level) FILTER (window_start >= shifted_at) AS mean_after
    FROM (SELECT DISTINCT feature, region, date_trunc('hour', window_start) AS shifted_at FROM levels)
    JOIN levels USING (feature, region)
    GROUP BY ALL
)
SELECT feature, region, shifted_at, rows_before, rows_after,
       exp(mean_before) - 1 AS level_before_ms, exp(mean_after) - 1 AS level_after_ms,
       exp(mean_after - mean_before) - 1 AS relative_change, abs(relative_change) >= 0.1 AS is_shift
FROM divisions
WHERE least(rows_before, rows_after) >= 60
QUALIFY row_number() OVER (
    PARTITION BY feature, region
    ORDER BY round((mean_after - mean_before) ** 2 / (1 / rows_before + 1 / rows_after), 6) DESC, shifted_at
) = 1
