SELECT region, a.feature AS feature_a, b.feature AS feature_b, count(*) AS common_minutes,
       CASE WHEN count(DISTINCT a.p95_latency_ms) > 1 AND count(DISTINCT b.p95_latency_ms) > 1
            THEN corr(a.p95_latency_ms, b.p95_latency_ms) END AS correlation
FROM gold_metrics a JOIN gold_metrics b USING (region, window_start)
WHERE a.feature < b.feature
GROUP BY region, a.feature, b.feature
HAVING common_minutes >= 15
