-- The blacklists' verdict on every click of the feed.
SELECT DISTINCT click_id, channel, click_time,
       CASE WHEN ip IN (SELECT ip FROM ip_blacklist) THEN 'blocked_ip'
            WHEN device IN (SELECT device FROM device_blacklist) THEN 'blocked_device'
            ELSE 'accepted' END AS verdict
FROM test_clicks
