WITH assessed AS (
    SELECT coalesce(greatest(event_count_zscore, latency_zscore), 0) AS score,
           EXISTS (SELECT 1 FROM incident_labels l
                   WHERE l.feature = s.feature AND l.region = s.region
                     AND l.started_at <= s.window_start AND s.window_start < l.ended_at) AS positive
    FROM ({{history_scores}}) s
)
SELECT threshold, count(*) FILTER (positive AND score > threshold) AS true_positives,
       count(*) FILTER (NOT positive AND score > threshold) AS false_positives,
       count(*) FILTER (positive AND score <= threshold) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM (SELECT unnest([2, 2.5, 3, 3.5, 4, 5])::DOUBLE AS threshold) LEFT JOIN assessed ON true
GROUP BY threshold
