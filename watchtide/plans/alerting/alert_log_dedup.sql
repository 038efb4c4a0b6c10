SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, feature, region,
       min(escalated_at) AS first_escalated_at, max(escalated_at) AS last_escalated_at,
       min(replayed_at) AS first_replayed_at, count(*) AS log_rows,
       CASE WHEN count(escalated_at) > 0 AND count(replayed_at) > 0 THEN 'both'
            WHEN count(escalated_at) > 0 THEN 'escalation'
            WHEN count(replayed_at) > 0 THEN 'replay' END AS alert_source
FROM alert_log
GROUP BY window_start, feature, region
