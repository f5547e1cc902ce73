-- The address blacklist after one batch of labelled clicks.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
activity AS (
    SELECT ip, count(*) AS clicks, max(is_attributed) = 1 AS installed, max(click_time) AS latest
    FROM clicks
    WHERE ip IS NOT NULL
    GROUP BY ip
)
SELECT ip, listed_time, last_click_time, click_total, note, 'unchanged' AS outcome
FROM ip_blacklist ANTI JOIN activity USING (ip)
UNION ALL
SELECT ip, listed_time, greatest(last_click_time, latest), coalesce(click_total, 0) + clicks, note,
       'updated'
FROM ip_blacklist JOIN activity USING (ip)
WHERE NOT installed
UNION ALL
SELECT ip, latest, latest, clicks, NULL, 'inserted'
FROM activity ANTI JOIN ip_blacklist USING (ip)
WHERE clicks >= 50 AND NOT installed
