WITH neighbours AS (
    SELECT *, record_offset - lag(record_offset) OVER in_order - 1 AS skipped,
           broker_time < lag(broker_time) OVER in_order AS steps_back
    FROM topic_records
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset)
),
top_keys AS (
    SELECT partition_id, record_key AS top_key, count(*) AS n
    FROM topic_records
    WHERE record_key IS NOT NULL
    GROUP BY partition_id, record_key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY n DESC, record_key) = 1
)
SELECT partition_id, count(*) AS records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (steps_back) AS time_reversals,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       top_key, coalesce(n, 0) AS top_key_records
FROM neighbours LEFT JOIN top_keys USING (partition_id)
GROUP BY partition_id, top_key, n
