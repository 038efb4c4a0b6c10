SELECT event_date, os, count(*) AS events, count(*) - count(delay) AS unknown_events,
       count(*) FILTER (delay < 0) AS early_events, count(*) FILTER (delay > 600) AS late_events,
       quantile_disc(delay, 0.5) AS p50_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s,
       quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM ({{silver}}))
GROUP BY ALL
