SELECT window_start, feature, region, baseline_rows,
       CASE WHEN baseline_rows >= 15 THEN event_count_zscore END AS event_count_zscore,
       CASE WHEN baseline_rows >= 15 THEN latency_zscore END AS latency_zscore,
       CASE WHEN baseline_rows >= 15 THEN is_anomaly END AS is_anomaly
FROM (
    SELECT *, count(*) OVER baseline AS baseline_rows, {{score_columns}}
    FROM ({{named_gold}})
    WINDOW baseline AS (PARTITION BY feature, region ORDER BY window_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
