WITH flat AS (SELECT {{flat_columns}} FROM bronze_events),
all_variants AS (SELECT event_id, count(*) AS variants FROM (SELECT DISTINCT * FROM flat) GROUP BY ALL),
all_contents AS (
    SELECT event_id, count(*) AS contents FROM (SELECT DISTINCT * EXCLUDE (ingest_ts) FROM flat) GROUP BY ALL
)
SELECT event_id, count(*) AS copies, variants,
       CASE WHEN variants = 1 THEN 'exact' WHEN contents = 1 THEN 'resent' ELSE 'conflicting' END AS kind,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       coalesce(last_event_time > first_event_time + INTERVAL 10 MINUTE, false) AS beyond_lateness
FROM flat JOIN all_variants USING (event_id) JOIN all_contents USING (event_id)
GROUP BY event_id, variants, contents
HAVING copies > 1
