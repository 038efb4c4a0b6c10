SELECT {{gold_columns}},
       CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS merge_action,
       count(*) FILTER (NOT late) AS previous_count
FROM (SELECT *, coalesce(arrived_at > event_time + INTERVAL 10 MINUTE, false) AS late FROM ({{silver}}))
GROUP BY event_minute, feature, region
HAVING bool_or(late)
