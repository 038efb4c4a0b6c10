WITH rules(rule, long, short, rate) AS (VALUES
    ('fast_burn', INTERVAL 1 HOUR, INTERVAL 5 MINUTE, 14.4),
    ('slow_burn', INTERVAL 6 HOUR, INTERVAL 30 MINUTE, 6.0)
),
requests AS (
    SELECT feature, region, event_time, coalesce(event_type = 'error', false) OR latency_ms >= 2000 AS bad,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS check_time
    FROM ({{silver}})
    WHERE feature IS NOT NULL AND region IS NOT NULL
)
SELECT c.check_time, feature, region, rule, count(*) AS events, count(*) FILTER (bad) AS bad_events,
       100 * bad_events / events AS burn_rate,
       100 * avg(bad::INTEGER) FILTER (event_time >= c.check_time - short) AS recent_burn_rate
FROM (SELECT DISTINCT feature, region, check_time FROM requests) c
JOIN requests USING (feature, region)
JOIN rules ON event_time >= c.check_time - long AND event_time < c.check_time
GROUP BY c.check_time, feature, region, rule, rate
HAVING bad_events >= 3 AND round(least(burn_rate, recent_burn_rate), 9) >= rate
