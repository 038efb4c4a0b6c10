-- Every message, with its value as doc if that is a JSON object.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM (SELECT *, try(decode(record_value)) AS body FROM topic_records)
