WITH spellings AS (
    SELECT dimension, dimension_value, count(*) AS events, min(event_time) AS first_seen
    FROM (UNPIVOT ({{silver}}) ON event_type, feature, os, country, region
          INTO NAME dimension VALUE dimension_value)
    GROUP BY ALL
)
SELECT *, first(dimension_value) OVER usual_first AS usual_value, first(events) OVER usual_first AS usual_events
FROM spellings
WINDOW usual_first AS (PARTITION BY dimension, nfc_normalize(lower(trim(dimension_value, ' ')))
                       ORDER BY events DESC, dimension_value)
QUALIFY dimension_value <> usual_value
