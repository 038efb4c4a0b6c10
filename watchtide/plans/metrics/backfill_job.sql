WITH scores AS ({{daily_scores}})
SELECT * EXCLUDE (minutes, mean_of_means), true AS recomputed,
       (SELECT count(*) FROM scores s
        WHERE s.is_anomaly AND s.feature = h.feature AND s.region = h.region
          AND date_trunc('hour', s.window_start) = h.window_start) AS replayed_alerts
FROM ({{gold_hours}}) h
WHERE window_start::DATE = DATE '2025-01-20'
UNION ALL
SELECT *, false, 0 FROM hourly_store WHERE window_start::DATE <> DATE '2025-01-20'
