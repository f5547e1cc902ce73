-- Each complete click's probability, with count features from the labelled history.
WITH history AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
by_group AS (SELECT ip, device, app, count(*) AS in_group FROM history GROUP BY ALL),
by_ip AS (SELECT ip, count(*) AS from_ip FROM history GROUP BY ip),
features AS (
    SELECT *,
           click_time::DATE - (SELECT min(click_time)::DATE FROM history) AS time_index,
           second(click_time) AS second_of_minute, minute(click_time) AS minute_of_hour,
           hour(click_time) AS hour_of_day, day(click_time) AS day_of_month,
           ln(1 + coalesce(in_group, 0)) AS click_count, 1 + coalesce(from_ip, 0) AS ip_click_count
    FROM (SELECT DISTINCT * FROM test_clicks)
    LEFT JOIN by_group USING (ip, device, app)
    LEFT JOIN by_ip USING (ip)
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
