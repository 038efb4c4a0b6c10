-- Each silver event once per dimension.
SELECT event_hour, event_date, latency_ms,
       unnest(['event_type', 'feature', 'os', 'app_version', 'country', 'region']) AS dimension,
       unnest([event_type, feature, os, app_version, country, region]) AS dimension_value
FROM ({{silver}})
