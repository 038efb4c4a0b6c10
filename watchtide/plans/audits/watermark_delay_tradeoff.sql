WITH arrivals AS (
    SELECT *, max(event_time) OVER (ORDER BY date_trunc('minute', arrived_at)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS high_mark
    FROM ({{silver}})
    WHERE arrived_at IS NOT NULL
),
outcomes AS (
    SELECT *, event_minute + to_minutes(1 + lateness_minutes) <= high_mark AS lost
    FROM (SELECT unnest([1, 5, 10, 30, 60, 360, 1440]) AS lateness_minutes) LEFT JOIN arrivals ON true
)
SELECT lateness_minutes, count(event_id) AS events, count(*) FILTER (lost) AS lost_events,
       lost_events / nullif(count(event_id), 0) AS lost_share,
       count(DISTINCT (event_minute, feature, region)) FILTER (lost) AS damaged_windows
FROM outcomes
GROUP BY lateness_minutes
