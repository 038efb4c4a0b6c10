SELECT window_start, feature, region, score,
       CASE WHEN score >= 3.5 THEN 'escalated' ELSE 'anomaly' END AS severity,
       CASE WHEN latency_zscore = score AND p95_latency_ms > mean_latency THEN 'latency_regression'
            WHEN latency_zscore = score THEN 'latency_drop'
            WHEN events_count > mean_events THEN 'traffic_spike'
            ELSE 'traffic_drop' END AS symptom,
       row_number() OVER (PARTITION BY window_start::DATE
                          ORDER BY round(score, 6) DESC, window_start, feature, region)::INTEGER AS day_rank
FROM (SELECT *, greatest(event_count_zscore, latency_zscore) AS score FROM ({{history_scores}}))
WHERE score > 3
