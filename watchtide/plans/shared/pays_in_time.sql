EXISTS (SELECT 1 FROM silver_events p
        WHERE p.event_type = 'payment' AND p.session_id = c.session_id
          AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE)
