WITH windows AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, feature, count(*) AS events,
           count(*) FILTER (event_type = 'error') AS errors
    FROM ({{silver}})
    GROUP BY ALL
)
SELECT *, coalesce(sum(events) OVER past, 0)::BIGINT AS baseline_events,
       sum(errors) OVER past / sum(events) OVER past AS baseline_rate,
       (errors - events * baseline_rate) / nullif(sqrt(events * baseline_rate * (1 - baseline_rate)), 0) AS zscore,
       coalesce(zscore > 3 AND errors >= 3, false) AS is_anomaly
FROM windows
WINDOW past AS (PARTITION BY feature ORDER BY window_start
                RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 10 MINUTE PRECEDING)
