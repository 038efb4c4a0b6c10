WITH moves AS (
    SELECT session_id, feature, lag(feature) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS origin
    FROM ({{silver}})
    WHERE session_id IS NOT NULL AND feature IS NOT NULL
    QUALIFY origin IS NOT NULL
),
sessions AS (
    SELECT session_id, count(*) AS transitions, avg(-ln(chance)) AS surprise, min(chance) AS rarest_probability
    FROM (SELECT *, count(*) OVER (PARTITION BY origin, feature) / count(*) OVER (PARTITION BY origin) AS chance
          FROM moves)
    GROUP BY ALL
)
SELECT *, coalesce(surprise > avg(surprise) OVER () + 3 * nullif(stddev_samp(surprise) OVER (), 0), false)
          AS is_abnormal
FROM sessions
