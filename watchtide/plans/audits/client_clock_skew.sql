SELECT arrived_at::DATE AS arrival_date, os, app_version, count(*) AS events,
       count(*) FILTER (lead_s > 60) AS events_ahead,
       count(DISTINCT user_id) FILTER (lead_s > 60) AS users_ahead,
       avg(lead_s) FILTER (lead_s > 60) AS mean_lead_s, max(lead_s) AS max_lead_s
FROM (SELECT *, (epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS lead_s FROM ({{silver}}))
WHERE arrived_at IS NOT NULL
GROUP BY ALL
HAVING events_ahead > 0
