WITH RECURSIVE flagged AS (
    SELECT feature, region, window_start, dense_rank() OVER (ORDER BY region, feature) AS id,
           count(*) OVER (PARTITION BY feature, region) AS n
    FROM ({{history_scores}})
    WHERE is_anomaly
),
members AS (SELECT DISTINCT id, feature, region, n FROM flagged),
linked AS (
    SELECT a.id, b.id AS other
    FROM flagged a JOIN flagged b ON a.window_start = b.window_start AND a.id <> b.id
    GROUP BY a.id, b.id, a.n, b.n
    HAVING count(*) >= 2 AND 20 * count(*) >= a.n + b.n - count(*)
),
reachable AS (
    SELECT id, id AS reached FROM members
    UNION
    SELECT r.id, l.other FROM reachable r JOIN linked l ON l.id = r.reached
),
domains AS (SELECT id, count(*) AS group_size, min(reached) AS first_id FROM reachable GROUP BY id)
SELECT m.feature, m.region, m.n AS anomalous_minutes,
       (SELECT count(*) FROM linked l WHERE l.id = m.id) AS links, group_size,
       f.region AS group_region, f.feature AS group_feature
FROM members m JOIN domains d ON d.id = m.id JOIN members f ON f.id = d.first_id
