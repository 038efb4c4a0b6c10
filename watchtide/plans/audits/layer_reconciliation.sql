WITH fates AS (
    SELECT *, is_valid AND copy_number = 1 AS kept,
           date_trunc('minute', event_time) + INTERVAL 11 MINUTE
               <= max(event_time) FILTER (is_valid AND copy_number = 1) OVER () AS closed
    FROM ({{decoded}})
)
SELECT broker_time::DATE AS arrival_date, count(*) AS bronze_rows, count(*) FILTER (NOT is_valid) AS rejected,
       count(*) FILTER (is_valid AND NOT kept) AS repeats, count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (kept AND NOT closed) AS pending, count(*) FILTER (kept AND closed) AS gold_events
FROM fates
GROUP BY ALL
