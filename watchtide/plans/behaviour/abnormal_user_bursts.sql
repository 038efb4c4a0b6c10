WITH counted AS (
    SELECT user_id, event_time,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM silver_events
    WHERE user_id IS NOT NULL
),
peaks AS (
    SELECT user_id, count(*) AS events, max(recent) AS peak_events,
           first(event_time ORDER BY recent DESC, event_time) AS peak_time
    FROM counted
    GROUP BY ALL
)
SELECT *, (peak_events - avg(peak_events) OVER ()) / nullif(stddev_samp(peak_events) OVER (), 0) AS zscore
FROM peaks
QUALIFY zscore > 3
