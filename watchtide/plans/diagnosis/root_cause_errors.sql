WITH attempt AS (SELECT *, event_type IS NOT DISTINCT FROM 'error' AS failed FROM ({{silver}}))
{{failure_causes}}
