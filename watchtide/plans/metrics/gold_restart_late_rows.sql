WITH silver AS ({{silver}}),
watermarks AS (
    SELECT delivery, max(max(event_time)) OVER (ORDER BY delivery) - INTERVAL 10 MINUTE AS watermark
    FROM silver GROUP BY delivery
),
windows AS (
    SELECT {{gold_columns}}
    FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM watermarks w
                      WHERE w.delivery < s.delivery AND s.event_minute + INTERVAL 1 MINUTE <= w.watermark)
    GROUP BY ALL
)
SELECT window_start, window_end, feature, region, events_count, avg_latency_ms, min(delivery) AS closed_by
FROM windows JOIN watermarks ON window_end <= watermark
GROUP BY ALL
