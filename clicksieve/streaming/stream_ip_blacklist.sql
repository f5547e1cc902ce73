-- Each address's totals and flag once the whole labelled feed has arrived.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT ip, count(*) AS ip_click_count, sum(is_attributed)::BIGINT AS installs,
       max(click_time) AS last_click, ip_click_count >= 50 AND installs = 0 AS flagged
FROM clicks
WHERE ip IS NOT NULL
GROUP BY ip
