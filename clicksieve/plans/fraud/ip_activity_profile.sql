-- Each address's breadth and pace of clicking.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY ip, date_trunc('hour', click_time)) AS hour_clicks,
           count(app) OVER (PARTITION BY ip, app) AS app_clicks
    FROM clicks
    WHERE ip IS NOT NULL
)
SELECT ip, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
       count(DISTINCT app) AS apps, count(DISTINCT channel) AS channels,
       count(DISTINCT (device, os)) FILTER (device IS NOT NULL AND os IS NOT NULL) AS handsets,
       count(DISTINCT date_trunc('hour', click_time)) AS active_hours,
       max(hour_clicks) AS peak_hour_clicks,
       first(app ORDER BY app_clicks DESC, app) AS top_app,
       nullif(max(app_clicks), 0) / count(*) AS top_app_share
FROM counted
GROUP BY ip
