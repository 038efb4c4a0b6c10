WITH records AS (
    SELECT *, json_type(doc, '$.metrics.latency_ms') AS sent_type, doc ->> '$.metrics.latency_ms' AS sent
    FROM ({{decoded}})
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL
),
silver AS (
    SELECT event_time, date_trunc('minute', event_time) AS event_minute, feature, region, is_valid,
           floor(sent::DOUBLE)::INTEGER AS latency_ms
    FROM records
    WHERE is_valid
       OR CASE WHEN sent_type = 'VARCHAR' THEN regexp_full_match(sent, '[0-9]{1,9}')
               WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN sent::DOUBLE >= 0 AND sent::DOUBLE < 1e9 END
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_id, record_offset) = 1
)
SELECT * EXCLUDE (window_end)
FROM (SELECT {{gold_columns}}, count(*) FILTER (NOT is_valid) AS recovered_events FROM silver GROUP BY ALL)
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM silver)
