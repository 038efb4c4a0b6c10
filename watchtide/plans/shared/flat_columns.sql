event_id, event_type, user_id, session_id, event_ts, ingest_ts,
product.feature AS feature, product.action AS action, device.os AS os,
device.app_version AS app_version, geo.country AS country, geo.region AS region,
metrics.latency_ms AS latency_ms, metrics.value AS value, event_time
