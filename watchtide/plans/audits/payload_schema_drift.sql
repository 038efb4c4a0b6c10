WITH declared(section, name, wanted) AS (VALUES
    ('', 'event_id', 'string'), ('', 'event_type', 'string'), ('', 'user_id', 'string'),
    ('', 'session_id', 'string'), ('', 'event_ts', 'string'), ('', 'ingest_ts', 'string'),
    ('', 'product', 'object'), ('product.', 'feature', 'string'), ('product.', 'action', 'string'),
    ('', 'device', 'object'), ('device.', 'os', 'string'), ('device.', 'app_version', 'string'),
    ('', 'geo', 'object'), ('geo.', 'country', 'string'), ('geo.', 'region', 'string'),
    ('', 'metrics', 'object'), ('metrics.', 'latency_ms', 'integer'), ('metrics.', 'value', 'number')
),
top_level AS (
    SELECT partition_id, record_offset, broker_time, '' AS section, f.key AS name, f.value, f.type
    FROM ({{objects}}), json_each(doc) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY partition_id, record_offset, f.key)
),
nested AS (
    SELECT partition_id, record_offset, broker_time, t.name || '.', f.key, f.value, f.type
    FROM top_level t, json_each(t.value) f
    WHERE t.type = 'OBJECT' AND t.name IN ('product', 'device', 'geo', 'metrics')
    QUALIFY f.id = max(f.id) OVER (PARTITION BY partition_id, record_offset, t.name, f.key)
),
fields AS (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(type) END AS json_type
    FROM (SELECT * FROM top_level UNION ALL SELECT * FROM nested)
)
SELECT section || name AS path,
       CASE WHEN wanted IS NULL THEN 'unknown_field' ELSE 'wrong_type' END AS finding, json_type,
       count(*) AS records, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM fields LEFT JOIN declared USING (section, name)
WHERE wanted IS NULL
   OR NOT (json_type IN ('null', wanted)
           OR wanted = 'integer' AND type IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INTEGER) IS NOT NULL)
GROUP BY ALL
