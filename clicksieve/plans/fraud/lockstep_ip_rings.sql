-- Suspect addresses grouped by chains of identical clicks, as a plain transitive closure.
WITH RECURSIVE clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
suspects AS (
    SELECT ip, count(*) AS ip_clicks
    FROM clicks
    WHERE ip IS NOT NULL
    GROUP BY ip
    HAVING count(*) >= 50 AND max(is_attributed) = 0
),
suspect_clicks AS (SELECT * FROM clicks SEMI JOIN suspects USING (ip)),
links AS (
    SELECT DISTINCT a.ip, b.ip AS other
    FROM suspect_clicks a JOIN suspect_clicks b USING (app, device, os, channel, click_time)
),
reach (ip, other) AS (
    SELECT ip, ip FROM suspects
    UNION
    SELECT reach.ip, links.other FROM reach JOIN links ON links.ip = reach.other
),
members AS (SELECT ip, min(other) AS ring_id FROM reach GROUP BY ip)
SELECT ip, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size,
       (sum(ip_clicks) OVER (PARTITION BY ring_id))::BIGINT AS ring_clicks
FROM members JOIN suspects USING (ip)
