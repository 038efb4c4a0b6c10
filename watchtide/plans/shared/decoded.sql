-- Every message with its decoded fields; copy_number is 1 for the first valid arrival of an id.
SELECT *,
       coalesce(event_id IS NOT NULL AND event_time IS NOT NULL AND latency_ms >= 0, false) AS is_valid,
       row_number() OVER (PARTITION BY is_valid, event_id
                          ORDER BY broker_time, partition_id, record_offset) AS copy_number
FROM (
    SELECT doc ->> '$.event_id' AS event_id, doc ->> '$.event_type' AS event_type,
           doc ->> '$.user_id' AS user_id, doc ->> '$.session_id' AS session_id,
           doc ->> '$.event_ts' AS event_ts, doc ->> '$.ingest_ts' AS ingest_ts,
           doc ->> '$.product.feature' AS feature, doc ->> '$.product.action' AS action,
           doc ->> '$.device.os' AS os, doc ->> '$.device.app_version' AS app_version,
           doc ->> '$.geo.country' AS country, doc ->> '$.geo.region' AS region,
           CASE WHEN json_type(doc, '$.metrics.latency_ms') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.metrics.latency_ms' AS INTEGER) END AS latency_ms,
           CASE WHEN json_type(doc, '$.metrics.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.metrics.value' AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(event_ts, {{iso_pattern}})
                THEN try_cast(event_ts AS TIMESTAMPTZ) END AS event_time,
           partition_id, record_offset, broker_time, record_value, doc
    FROM ({{objects}})
)
