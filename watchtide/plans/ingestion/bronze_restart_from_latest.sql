SELECT partition_id, record_offset,
       CASE WHEN broker_time < TIMESTAMPTZ '2025-01-19 00:00:00+00' THEN 1 ELSE 2 END AS run,
       event_id, event_time, latency_ms
FROM ({{decoded}})
WHERE broker_time >= TIMESTAMPTZ '2025-01-16 00:00:00+00'
