WITH first_checkouts AS (
    SELECT * FROM ({{silver}})
    WHERE session_id IS NOT NULL AND event_type = 'checkout'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) = 1
),
by_hour AS (
    SELECT event_hour AS window_start, region, count(*) AS checkouts, count(*) FILTER (pays) AS converted
    FROM (SELECT *, {{pays_in_time}} AS pays FROM first_checkouts c)
    GROUP BY ALL
)
SELECT *, (sum(converted) OVER (PARTITION BY region) - converted)
          / nullif(sum(checkouts) OVER (PARTITION BY region) - checkouts, 0) AS baseline_rate,
       (converted - checkouts * baseline_rate)
          / nullif(sqrt(checkouts * baseline_rate * (1 - baseline_rate)), 0) AS zscore,
       coalesce(zscore < -3, false) AS is_drop
FROM by_hour
