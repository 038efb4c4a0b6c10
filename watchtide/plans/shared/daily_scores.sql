SELECT *, {{score_columns}}
FROM ({{named_gold}})
WINDOW baseline AS (PARTITION BY feature, region, window_start::DATE)
