SELECT *,
       CASE WHEN regexp_full_match(start_ts, {{iso_pattern}})
            THEN try_cast(start_ts AS TIMESTAMPTZ) END AS starts,
       CASE WHEN regexp_full_match(end_ts, {{iso_pattern}})
            THEN try_cast(end_ts AS TIMESTAMPTZ) END AS ends
FROM backfill_requests
