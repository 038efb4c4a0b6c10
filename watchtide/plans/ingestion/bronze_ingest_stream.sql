SELECT * EXCLUDE (partition_id, record_offset, broker_time, record_value, doc, is_valid, copy_number)
FROM ({{decoded}})
