-- Per user and installed app: the way to the first install.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
paths AS (
    SELECT *,
           min(click_time) FILTER (is_attributed = 1) OVER (PARTITION BY ip, device, os, app)
               AS install_click_time
    FROM clicks
    WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND app IS NOT NULL
)
SELECT ip, device, os, app, install_click_time,
       first(channel ORDER BY is_attributed DESC, click_time, channel NULLS LAST)
           AS install_channel,
       first(channel ORDER BY click_time, channel NULLS LAST) AS first_channel,
       count(*) FILTER (click_time < install_click_time) AS earlier_clicks,
       date_diff('second', min(click_time), install_click_time) AS seconds_from_first
FROM paths
WHERE install_click_time IS NOT NULL
GROUP BY ip, device, os, app, install_click_time
