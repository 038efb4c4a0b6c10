SELECT partition_id, record_offset, broker_time,
       CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN event_time IS NULL THEN 'bad_event_time'
            ELSE 'bad_latency' END AS reason,
       event_id, octet_length(record_value)::INTEGER AS value_bytes
FROM ({{decoded}})
WHERE NOT is_valid
