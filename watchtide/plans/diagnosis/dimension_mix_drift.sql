WITH counts AS (SELECT event_date, dimension, dimension_value, count(*) AS n FROM ({{dimension_values}}) GROUP BY ALL),
totals AS (SELECT event_time::DATE AS event_date, count(*) AS total FROM silver_events GROUP BY ALL),
paired AS (
    SELECT event_date, dimension, dimension_value, sum(n_before) AS n_before, sum(n_after) AS n_after
    FROM (SELECT event_date, dimension, dimension_value, 0 AS n_before, n AS n_after FROM counts
          UNION ALL SELECT event_date + 1, dimension, dimension_value, n, 0 FROM counts)
    GROUP BY ALL
),
shares AS (
    SELECT paired.*, n_before / earlier.total AS p, n_after / later.total AS q,
           row_number() OVER (PARTITION BY paired.event_date, dimension
                              ORDER BY abs(n_after * earlier.total - n_before * later.total) DESC,
                                       dimension_value NULLS FIRST) AS place
    FROM paired
    JOIN totals later ON later.event_date = paired.event_date
    JOIN totals earlier ON earlier.event_date = paired.event_date - 1
)
SELECT event_date, dimension,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence,
       first(dimension_value ORDER BY place) AS top_value, first(p ORDER BY place) AS share_before,
       first(q ORDER BY place) AS share_after, count(*) FILTER (n_before = 0) AS new_values
FROM shares
GROUP BY ALL
