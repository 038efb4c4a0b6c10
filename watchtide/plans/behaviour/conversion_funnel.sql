WITH silver AS ({{silver}}),
entries AS (
    SELECT * FROM silver
    WHERE session_id IS NOT NULL AND event_type = 'page_view'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) = 1
),
checkouts AS (
    SELECT *, (SELECT min(c.event_time) FROM silver c
               WHERE c.session_id = e.session_id AND c.event_type = 'checkout' AND c.event_time >= e.event_time)
              AS checkout_at
    FROM entries e
),
sessions AS (
    SELECT *, EXISTS (SELECT 1 FROM silver p
                      WHERE p.session_id = c.session_id AND p.event_type = 'payment' AND p.event_time >= checkout_at)
              AS pays
    FROM checkouts c
)
SELECT event_date, region, os, count(*) AS viewed, count(checkout_at) AS checked_out,
       count(*) FILTER (pays) AS paid, checked_out / viewed AS checkout_rate,
       paid / nullif(checked_out, 0) AS payment_rate
FROM sessions
GROUP BY event_date, region, os
