-- Silver events, flattened, with their windows and their arrival.
SELECT {{flat_columns}},
       date_trunc('minute', event_time) AS event_minute,
       date_trunc('hour', event_time) AS event_hour,
       event_time::DATE AS event_date,
       CASE WHEN regexp_full_match(ingest_ts, {{iso_pattern}})
            THEN try_cast(ingest_ts AS TIMESTAMPTZ) END AS arrived_at,
       CASE WHEN arrived_at < TIMESTAMPTZ '2025-01-18 00:00:00+00' THEN 1
            WHEN arrived_at < TIMESTAMPTZ '2025-01-20 00:00:00+00' THEN 2
            ELSE 3 END AS delivery
FROM silver_events
