-- Needs a table named attempt, with event_hour, the four dimensions and failed.
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY round(zscore, 6) DESC)::INTEGER AS cause_rank
FROM (
    SELECT *, failures - attempts * usual_rate AS excess_failures,
           excess_failures / nullif(sqrt(attempts * usual_rate * (1 - usual_rate)), 0) AS zscore
    FROM (
        SELECT *,
               (sum(failures) OVER same_value - failures + 20 * sum(failures) OVER () / sum(attempts) OVER ())
               / (sum(attempts) OVER same_value - attempts + 20) AS usual_rate
        FROM (
            SELECT event_hour AS window_start, dimension, dimension_value,
                   count(*) AS attempts, count(*) FILTER (failed) AS failures
            FROM attempt
            UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (feature, region, os, app_version))
            GROUP BY ALL
        )
        WINDOW same_value AS (PARTITION BY dimension, dimension_value)
    )
)
WHERE zscore > 3 AND failures >= 3
