SELECT feature, region, window_end AS gap_start,
       coalesce(resumed_at, (SELECT max(window_end) FROM gold_metrics)) AS gap_end,
       date_diff('minute', window_end, coalesce(resumed_at, (SELECT max(window_end) FROM gold_metrics)))
           AS silent_minutes,
       resumed_at IS NULL AS ongoing, events_count AS last_events_count
FROM (SELECT *, lead(window_start) OVER (PARTITION BY feature, region ORDER BY window_start) AS resumed_at
      FROM gold_metrics)
WHERE silent_minutes > 15
