WITH counted AS (
    SELECT *, greatest(event_count_zscore, latency_zscore) AS score,
           count(*) FILTER (is_anomaly) OVER same_region AS region_anomalies,
           count(*) OVER same_region AS region_series,
           count(*) FILTER (is_anomaly) OVER same_feature AS feature_anomalies,
           count(*) OVER same_feature AS feature_series,
           region_anomalies >= greatest(3, region_series / 2) AS region_affected,
           feature_anomalies >= greatest(3, feature_series / 2) AS feature_affected
    FROM ({{history_scores}})
    WINDOW same_region AS (PARTITION BY window_start, region),
           same_feature AS (PARTITION BY window_start, feature)
)
SELECT window_start, feature, region, score,
       CASE WHEN region_affected AND feature_affected THEN 'fleet'
            WHEN region_affected THEN 'region'
            WHEN feature_affected THEN 'feature'
            ELSE 'series' END AS scope,
       region_anomalies, region_series, feature_anomalies, feature_series
FROM counted
WHERE is_anomaly
