-- Each train click with the numbers of clicks that share its ip, channel, os and app.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT *,
       nullif(count(ip) OVER (PARTITION BY ip), 0) AS ip_click_count,
       nullif(count(channel) OVER (PARTITION BY channel), 0) AS channel_click_count,
       nullif(count(os) OVER (PARTITION BY os), 0) AS os_click_count,
       nullif(count(app) OVER (PARTITION BY app), 0) AS app_click_count
FROM clicks
