-- Addresses with at least 50 clicks and no install.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT ip, count(*) AS clicks, count(DISTINCT app) AS apps,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM clicks
WHERE ip IS NOT NULL
GROUP BY ip
HAVING count(*) >= 50 AND max(is_attributed) = 0
