SELECT {{gold_columns}}
FROM ({{silver}})
GROUP BY ALL
