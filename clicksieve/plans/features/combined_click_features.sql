-- Train and test clicks stacked, each with its own table's numeric features.
WITH clicks AS (
    SELECT DISTINCT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS source, * FROM test_clicks
),
features AS (
    SELECT *,
           (click_time::DATE - min(click_time::DATE) OVER (PARTITION BY source))::INT AS time_index,
           second(click_time)::INT AS second_of_minute,
           minute(click_time)::INT AS minute_of_hour,
           hour(click_time)::INT AS hour_of_day,
           day(click_time)::INT AS day_of_month,
           CASE WHEN ip IS NOT NULL AND device IS NOT NULL AND app IS NOT NULL
                THEN ln(count(*) OVER (PARTITION BY source, ip, device, app)) END AS click_count,
           CASE WHEN ip IS NOT NULL
                THEN count(*) OVER (PARTITION BY source, ip) END AS ip_click_count
    FROM clicks
)
SELECT ip, app, device, os, channel, time_index, second_of_minute, minute_of_hour, hour_of_day,
       day_of_month, click_count, source, coalesce(is_attributed, 0) AS is_attributed,
       coalesce(click_id, 0) AS click_id, ip_click_count
FROM features
