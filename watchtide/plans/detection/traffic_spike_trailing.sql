SELECT window_start, feature, region, events_count, count(*) OVER past AS baseline_rows,
       avg(events_count) OVER past AS baseline_mean, stddev_samp(events_count) OVER past AS baseline_std,
       (events_count - baseline_mean) / nullif(baseline_std, 0) AS zscore,
       CASE WHEN zscore > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM ({{named_gold}})
WINDOW past AS (PARTITION BY feature, region ORDER BY window_start
                RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY baseline_rows >= 15 AND abs(zscore) > 3
