SELECT request_id, start_ts, end_ts,
       CASE WHEN starts IS NULL THEN 'unreadable_start'
            WHEN ends IS NULL THEN 'unreadable_end'
            WHEN starts > ends THEN 'reversed_range'
            ELSE 'no_data' END AS reason
FROM ({{requests}})
WHERE NOT EXISTS (SELECT 1 FROM ({{gold_hours}})
                  WHERE starts <= ends AND window_end > starts AND window_start <= ends)
