SELECT window_start, window_end, feature, region, event_count, avg_latency_ms,
       count(*) AS requests, min(request_id) AS first_request_id
FROM ({{gold_hours}})
JOIN ({{requests}}) ON starts <= ends AND window_end > starts AND window_start <= ends
GROUP BY ALL
