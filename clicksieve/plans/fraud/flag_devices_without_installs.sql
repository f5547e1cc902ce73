-- Devices with at least 50 clicks and no install, set against those already listed.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
devices AS (
    SELECT device, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
           count(DISTINCT ip) AS ips, count(*) >= 50 AND installs = 0 AS suspect
    FROM clicks
    GROUP BY device
),
entries AS (SELECT DISTINCT device, true AS listed FROM device_blacklist)
SELECT device,
       CASE WHEN listed IS NULL THEN 'new' WHEN suspect THEN 'confirmed' ELSE 'unconfirmed' END
           AS status,
       coalesce(clicks, 0) AS clicks, coalesce(installs, 0) AS installs, coalesce(ips, 0) AS ips
FROM devices FULL JOIN entries USING (device)
WHERE device IS NOT NULL AND (suspect OR listed)
