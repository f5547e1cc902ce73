-- The complete test clicks and later clicks per band of log-odds under the stored weights.
WITH clicks AS (
    SELECT DISTINCT false AS is_later, * FROM test_clicks
    UNION ALL BY NAME
    SELECT DISTINCT true AS is_later, * FROM later_clicks
),
features AS (
    SELECT *,
           click_time::DATE - min(click_time::DATE) OVER (PARTITION BY is_later) AS time_index,
           ln(count(*) OVER (PARTITION BY is_later, ip, device, app)) AS click_count,
           count(*) OVER (PARTITION BY is_later, ip) AS ip_click_count
    FROM clicks
),
terms AS (
    SELECT is_later, click_id,
           unnest(['intercept', 'ip', 'time_index', 'second_of_minute', 'minute_of_hour',
                   'hour_of_day', 'day_of_month', 'click_count', 'ip_click_count',
                   'app=' || app, 'device=' || device, 'os=' || os, 'channel=' || channel]) AS term,
           unnest([1, ip, time_index, second(click_time), minute(click_time), hour(click_time),
                   day(click_time), click_count, ip_click_count, 1, 1, 1, 1]) AS value
    FROM features
    WHERE COLUMNS(['ip', 'app', 'device', 'os', 'channel']) IS NOT NULL
),
scored AS (
    SELECT is_later, floor(least(greatest(sum(value * coalesce(weight, 0)), -15), 15))::INT AS band
    FROM terms LEFT JOIN model_weights USING (term)
    GROUP BY is_later, click_id
),
bands AS (
    SELECT band, count(*) FILTER (NOT is_later) AS earlier_clicks,
           count(*) FILTER (is_later) AS later_clicks
    FROM scored
    GROUP BY band
),
shares AS (
    SELECT *,
           earlier_clicks / nullif(sum(earlier_clicks) OVER (), 0) AS earlier_share,
           later_clicks / nullif(sum(later_clicks) OVER (), 0) AS later_share,
           (earlier_clicks + 0.5) / sum(earlier_clicks + 0.5) OVER () AS smooth_earlier,
           (later_clicks + 0.5) / sum(later_clicks + 0.5) OVER () AS smooth_later
    FROM bands
)
SELECT * EXCLUDE (smooth_earlier, smooth_later),
       CASE WHEN earlier_share + later_share IS NOT NULL
            THEN (smooth_later - smooth_earlier) * ln(smooth_later / smooth_earlier)
       END AS instability
FROM shares
