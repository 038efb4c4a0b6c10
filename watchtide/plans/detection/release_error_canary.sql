WITH cells AS (
    SELECT os, app_version, event_hour, feature,
           count(*) AS n, count(*) FILTER (event_type = 'error') AS k
    FROM ({{silver}})
    WHERE os IS NOT NULL AND app_version IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(n) OVER stratum AS all_n, sum(k) OVER stratum / all_n AS rate
    FROM cells
    WINDOW stratum AS (PARTITION BY os, event_hour, feature)
    QUALIFY n < all_n
)
SELECT os, app_version, sum(n)::BIGINT AS compared_events, sum(k)::BIGINT AS errors,
       sum(n * rate) AS expected_errors,
       (errors - expected_errors)
       / nullif(sqrt(sum(n * rate * (1 - rate) * (all_n - n) / (all_n - 1))), 0) AS zscore,
       coalesce(zscore > 3 AND errors >= 3, false) AS is_regression
FROM compared
GROUP BY os, app_version
