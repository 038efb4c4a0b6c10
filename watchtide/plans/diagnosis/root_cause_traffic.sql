WITH tagged AS (SELECT * FROM ({{dimension_values}}) WHERE dimension IN ('region', 'feature', 'os')),
by_hour AS (SELECT event_hour, count(*) AS n FROM tagged WHERE dimension = 'os' GROUP BY ALL),
abnormal AS (SELECT event_hour FROM by_hour QUALIFY abs(n - avg(n) OVER ()) > 3 * stddev_samp(n) OVER ()),
grid AS (
    SELECT unnest((SELECT list(event_hour) FROM abnormal)) AS window_start, *
    FROM (SELECT dimension, dimension_value, count(*) AS total FROM tagged GROUP BY ALL)
),
counted AS (
    SELECT *, (SELECT count(*) FROM by_hour) AS h,
           (SELECT count(*) FROM tagged t
            WHERE t.event_hour = g.window_start AND t.dimension = g.dimension
              AND t.dimension_value IS NOT DISTINCT FROM g.dimension_value) AS observed
    FROM grid g
)
SELECT window_start, dimension, dimension_value, observed, total / h AS expected,
       observed - expected AS deviation,
       abs(deviation) / sum(abs(deviation)) OVER (PARTITION BY window_start, dimension) AS share,
       rank() OVER (PARTITION BY window_start, dimension ORDER BY abs(observed * h - total) DESC)::INTEGER
           AS cause_rank
FROM counted
