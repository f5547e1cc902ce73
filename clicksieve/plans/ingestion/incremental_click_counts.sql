-- Click counts per ip, device and app, taken over the whole table at once.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT ip, device, app, count(*) AS clicks, ln(count(*)) AS click_count,
       count(DISTINCT click_time::DATE) AS active_days, max(click_time::DATE) AS last_date
FROM clicks
WHERE ip IS NOT NULL AND device IS NOT NULL AND app IS NOT NULL
GROUP BY ip, device, app
