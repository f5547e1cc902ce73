-- Each complete test click's install probability under the stored weights.
WITH clicks AS (SELECT DISTINCT * FROM test_clicks),
features AS (
    SELECT *,
           (click_time::DATE - min(click_time::DATE) OVER ())::INT AS time_index,
           second(click_time)::INT AS second_of_minute,
           minute(click_time)::INT AS minute_of_hour,
           hour(click_time)::INT AS hour_of_day,
           day(click_time)::INT AS day_of_month,
           CASE WHEN ip IS NOT NULL AND device IS NOT NULL AND app IS NOT NULL
                THEN ln(count(*) OVER (PARTITION BY ip, device, app)) END AS click_count,
           CASE WHEN ip IS NOT NULL
                THEN count(*) OVER (PARTITION BY ip) END AS ip_click_count
    FROM clicks
),
terms AS (
    SELECT click_id,
           unnest(['intercept', 'ip', 'time_index', 'second_of_minute', 'minute_of_hour',
                   'hour_of_day', 'day_of_month', 'click_count', 'ip_click_count',
                   'app=' || app, 'device=' || device, 'os=' || os, 'channel=' || channel]) AS term,
           unnest([1, ip, time_index, second_of_minute, minute_of_hour,
                   hour_of_day, day_of_month, click_count, ip_click_count, 1, 1, 1, 1]) AS value
    FROM features
    WHERE COLUMNS(['ip', 'app', 'device', 'os', 'channel']) IS NOT NULL
)
SELECT click_id, 1 / (1 + exp(-sum(value * coalesce(weight, 0)))) AS probability
FROM terms LEFT JOIN model_weights USING (term)
GROUP BY click_id
