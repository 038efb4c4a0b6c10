WITH first_checkout AS (
    SELECT * FROM ({{silver}})
    WHERE event_type = 'checkout' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) = 1
), attempt AS (
    SELECT *, NOT {{pays_in_time}} AS failed FROM first_checkout c
)
{{failure_causes}}
