-- Traffic hour by hour, beside the same hour one day earlier.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
hours AS (
    SELECT date_trunc('hour', click_time) AS hour_start, count(*) AS clicks,
           sum(is_attributed)::BIGINT AS installs, count(DISTINCT ip) AS ips,
           avg(is_attributed) AS install_rate
    FROM clicks
    GROUP BY hour_start
)
SELECT today.*, yesterday.clicks AS clicks_day_before
FROM hours today
LEFT JOIN hours yesterday ON yesterday.hour_start = today.hour_start - INTERVAL 24 HOURS
