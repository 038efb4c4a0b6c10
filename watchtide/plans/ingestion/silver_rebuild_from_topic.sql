SELECT * EXCLUDE (broker_time, record_value, doc, is_valid, copy_number),
       count(*) OVER (PARTITION BY event_id) AS copies
FROM ({{decoded}})
WHERE is_valid
QUALIFY copy_number = 1
