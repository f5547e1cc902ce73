-- Clicks, installs and install rate of every app, device, os and channel code.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
codes AS (
    SELECT 'app' AS column_name, app AS code, ip, is_attributed FROM clicks
    UNION ALL SELECT 'device', device, ip, is_attributed FROM clicks
    UNION ALL SELECT 'os', os, ip, is_attributed FROM clicks
    UNION ALL SELECT 'channel', channel, ip, is_attributed FROM clicks
)
SELECT column_name, code, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
       count(DISTINCT ip) AS ips, avg(is_attributed) AS install_rate,
       avg(is_attributed) / (SELECT nullif(avg(is_attributed), 0) FROM clicks) AS lift
FROM codes
GROUP BY column_name, code
