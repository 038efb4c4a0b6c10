SELECT os, app_version, count(*) AS total_rows, count(*) - count(event_id) AS missing_event_id,
       count(*) - count(event_time) AS bad_event_time, count(*) - count(latency_ms) AS missing_latency,
       count(*) FILTER (latency_ms < 0) AS negative_latency, count(valid_id) AS valid_rows,
       valid_rows / total_rows AS valid_share, count(DISTINCT valid_id) AS valid_ids
FROM (SELECT {{flat_columns}},
             CASE WHEN event_time IS NOT NULL AND latency_ms >= 0 THEN event_id END AS valid_id
      FROM bronze_events)
GROUP BY os, app_version
