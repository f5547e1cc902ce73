-- The ten-minute periods in which an address clicked at least 20 times.
WITH clicks AS (
    SELECT DISTINCT click_id, ip, time_bucket(INTERVAL 5 MINUTES, click_time) AS step
    FROM test_clicks
    WHERE ip IS NOT NULL
),
periods AS (SELECT ip, unnest([step, step - INTERVAL 5 MINUTES]) AS period_start FROM clicks)
SELECT ip, period_start, count(*) AS clicks
FROM periods
GROUP BY ip, period_start
HAVING count(*) >= 20
