WITH silver AS ({{silver}}),
checks AS (
    SELECT TIMESTAMPTZ '2025-01-15 00:05:00+00' + to_minutes(5 * unnest(range(2016))) AS check_time, region
    FROM (SELECT DISTINCT region FROM silver)
),
seen AS (
    SELECT region, arrived_at, max(event_time) OVER (PARTITION BY region ORDER BY arrived_at) AS max_event_time
    FROM silver
    WHERE arrived_at IS NOT NULL
)
SELECT check_time, checks.region, max_event_time,
       (epoch_us(check_time) - epoch_us(max_event_time)) / 6e7 AS age_minutes,
       CASE WHEN age_minutes IS NULL THEN 'empty' WHEN age_minutes > 15 THEN 'stale' ELSE 'healthy' END AS status
FROM checks ASOF LEFT JOIN seen ON checks.region IS NOT DISTINCT FROM seen.region AND check_time >= arrived_at
