WITH first_checkouts AS (
    SELECT session_id, min(event_time) AS event_time
    FROM silver_events
    WHERE event_type = 'checkout' AND session_id IS NOT NULL
    GROUP BY ALL
),
assessed AS (
    SELECT {{pays_in_time}} AS pays,
           (SELECT avg(e.metrics.latency_ms) FROM silver_events e
            WHERE e.session_id = c.session_id AND e.event_time <= c.event_time) AS latency
    FROM first_checkouts c
)
SELECT band_start_ms, count(*) AS sessions, count(*) FILTER (pays) AS converted,
       converted / sessions AS conversion_rate,
       conversion_rate / nullif((SELECT avg(pays::INTEGER) FROM assessed), 0) AS lift
FROM assessed
ASOF JOIN (SELECT unnest([0, 100, 200, 300, 500, 1000, 2000]) AS band_start_ms) ON latency >= band_start_ms
GROUP BY band_start_ms
