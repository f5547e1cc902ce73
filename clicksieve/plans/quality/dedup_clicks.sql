-- The distinct train clicks and the number of raw rows behind each.
SELECT ip, app, device, os, channel, click_time, is_attributed, count(*) AS copies
FROM train_clicks
GROUP BY ALL
