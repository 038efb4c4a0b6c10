WITH steps AS (SELECT * FROM ({{silver}}) WHERE session_id IS NOT NULL)
SELECT event_id, session_id, user_id, event_time, region, os, value
FROM steps c
WHERE event_type = 'checkout'
  AND event_time + INTERVAL 40 MINUTE
      < (SELECT date_trunc('millisecond', max(event_time)) FROM steps WHERE event_type = 'checkout')
  AND event_time + INTERVAL 40 MINUTE
      < (SELECT date_trunc('millisecond', max(event_time)) FROM steps WHERE event_type = 'payment')
  AND NOT {{pays_in_time}}
