-- The clicks that the blacklists would block per channel, and the installs lost with them.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
screened AS (
    SELECT *, ip IN (SELECT ip FROM ip_blacklist) AS by_ip,
           device IN (SELECT device FROM device_blacklist) AS by_device
    FROM clicks
)
SELECT channel, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
       count(*) FILTER (by_ip) AS ip_blocked, count(*) FILTER (by_device) AS device_blocked,
       count(*) FILTER (by_ip OR by_device) AS blocked,
       count(*) FILTER ((by_ip OR by_device) AND is_attributed = 1) AS lost_installs
FROM screened
GROUP BY channel
