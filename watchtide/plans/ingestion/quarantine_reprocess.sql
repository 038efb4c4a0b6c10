WITH records AS (
    SELECT *, json_type(doc, '$.metrics.latency_ms') AS sent_type, doc ->> '$.metrics.latency_ms' AS sent
    FROM ({{decoded}})
)
SELECT event_id, event_time, feature, region, floor(sent::DOUBLE)::INTEGER AS latency_ms,
       partition_id, record_offset
FROM records
WHERE event_time IS NOT NULL AND event_id IS NOT NULL
  AND event_id NOT IN (SELECT event_id FROM records WHERE is_valid)
  AND CASE WHEN sent_type = 'VARCHAR' THEN regexp_full_match(sent, '[0-9]{1,9}')
           WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN sent::DOUBLE >= 0 AND sent::DOUBLE < 1e9 END
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_id, record_offset) = 1
