WITH valid AS (
    SELECT *, date_trunc('minute', event_time) AS event_minute,
           CASE WHEN broker_time < TIMESTAMPTZ '2025-01-18 00:00:00+00' THEN 1
                WHEN broker_time < TIMESTAMPTZ '2025-01-20 00:00:00+00' THEN 2
                ELSE 3 END AS delivery
    FROM ({{decoded}})
    WHERE is_valid
),
marked AS (
    SELECT *, date_trunc('millisecond', max(event_time) OVER earlier) - INTERVAL 10 MINUTE AS watermark
    FROM valid
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
silver AS (
    SELECT * FROM marked
    WHERE watermark IS NULL OR event_time > watermark
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_id, record_offset) = 1
),
gold AS (
    SELECT {{gold_columns}} FROM silver WHERE feature IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
closed AS (
    SELECT gold.*, min(delivery) AS closed_by
    FROM gold
    JOIN (SELECT delivery, max(event_time) AS newest FROM silver GROUP BY delivery)
      ON newest >= window_end + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT window_start, feature, region, closed_by, events_count, p95_latency_ms,
       event_count_zscore, latency_zscore,
       coalesce(event_count_zscore >= 3.5 OR latency_zscore >= 3.5, false) AS escalated
FROM (SELECT *, {{score_columns}} FROM closed WINDOW baseline AS (PARTITION BY feature, region, closed_by))
