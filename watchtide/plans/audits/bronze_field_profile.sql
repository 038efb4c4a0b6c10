WITH fields AS (
    SELECT unnest(['event_id', 'event_type', 'user_id', 'session_id', 'event_ts', 'ingest_ts',
                   'product.feature', 'product.action', 'device.os', 'device.app_version',
                   'geo.country', 'geo.region']) AS field,
           unnest(range(12)) AS place
),
texts AS (
    SELECT unnest([event_id, event_type, user_id, session_id, event_ts, ingest_ts,
                   product.feature, product.action, device.os, device.app_version,
                   geo.country, geo.region]) AS content,
           unnest(range(12)) AS place
    FROM bronze_events
)
SELECT field, count(texts.place) AS total_rows, total_rows - count(content) AS null_rows,
       count(DISTINCT content) AS distinct_values,
       count(*) FILTER (regexp_full_match(content, ' *')) AS blank_rows,
       max(length(content))::INTEGER AS max_length
FROM fields LEFT JOIN texts ON fields.place = texts.place
GROUP BY field
UNION ALL
SELECT 'metrics.latency_ms', count(*), count(*) - count(metrics.latency_ms),
       count(DISTINCT metrics.latency_ms), NULL, NULL
FROM bronze_events
UNION ALL
SELECT 'metrics.value', count(*), count(*) - count(metrics.value), count(DISTINCT metrics.value), NULL, NULL
FROM bronze_events
UNION ALL
SELECT 'event_time', count(*), count(*) - count(event_time), count(DISTINCT event_time), NULL, NULL
FROM bronze_events
