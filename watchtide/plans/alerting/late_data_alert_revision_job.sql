WITH runs AS (
    SELECT *, 'revised' AS run FROM ({{silver}})
    UNION ALL
    SELECT *, 'previous' FROM ({{silver}}) WHERE (arrived_at > event_time + INTERVAL 10 MINUTE) IS NOT true
),
gold AS (
    SELECT run, {{gold_columns}} FROM runs WHERE feature IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
windows AS (
    SELECT window_start, feature, region,
           max(greatest(event_count_zscore, latency_zscore)) FILTER (run = 'previous') AS previous_score,
           max(greatest(event_count_zscore, latency_zscore)) FILTER (run = 'revised') AS revised_score
    FROM (SELECT *, {{score_columns}} FROM gold WINDOW baseline AS (PARTITION BY run, feature, region))
    GROUP BY ALL
)
SELECT *, CASE WHEN round(previous_score, 6) >= 3.5 AND round(revised_score, 6) >= 3.5 THEN 'confirmed'
               WHEN round(previous_score, 6) >= 3.5 THEN 'retracted'
               ELSE 'raised' END AS revision
FROM windows
WHERE round(greatest(previous_score, revised_score), 6) >= 3.5
