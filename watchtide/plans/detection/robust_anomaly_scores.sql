WITH observations AS (
    SELECT window_start, feature, region, unnest(['events_count', 'p95_latency_ms']) AS metric,
           unnest([events_count, p95_latency_ms])::DOUBLE AS observed
    FROM ({{named_gold}})
),
centred AS (
    SELECT *, median(observed) OVER (PARTITION BY feature, region, metric) AS median_value FROM observations
)
SELECT *, median(abs(observed - median_value)) OVER (PARTITION BY feature, region, metric) AS mad,
       0.6745 * (observed - median_value) / nullif(mad, 0) AS robust_score
FROM centred
QUALIFY abs(robust_score) > 3.5
