-- Size, non-zero positions and values of each complete test click's feature vector.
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
),
codes AS (
    SELECT 'app' AS column_name, app AS code FROM clicks
    UNION ALL SELECT 'device', device FROM clicks
    UNION ALL SELECT 'os', os FROM clicks
    UNION ALL SELECT 'channel', channel FROM clicks
),
dictionary AS (
    SELECT column_name, code, count(*) AS clicks,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code::VARCHAR)
            - 1)::INT AS label_index,
           (count(*) OVER (PARTITION BY column_name) - 1)::INT AS width
    FROM codes
    WHERE code IS NOT NULL
    GROUP BY column_name, code
),
cells AS (
    SELECT click_id,
           8 + a.width + d.width + o.width + c.width AS vector_size,
           unnest([0, 1, 2, 3, 4, 5, 6, 7,
                   8 + nullif(a.label_index, a.width),
                   8 + a.width + nullif(d.label_index, d.width),
                   8 + a.width + d.width + nullif(o.label_index, o.width),
                   8 + a.width + d.width + o.width + nullif(c.label_index, c.width)]) AS place,
           unnest([ip, time_index, second_of_minute, minute_of_hour, hour_of_day, day_of_month,
                   click_count, ip_click_count, 1, 1, 1, 1]) AS entry
    FROM features
    JOIN dictionary a ON a.column_name = 'app' AND a.code = app
    JOIN dictionary d ON d.column_name = 'device' AND d.code = device
    JOIN dictionary o ON o.column_name = 'os' AND o.code = os
    JOIN dictionary c ON c.column_name = 'channel' AND c.code = channel
    WHERE source = 'test' AND ip IS NOT NULL
)
SELECT click_id, vector_size,
       list(place ORDER BY place) AS positions, list(entry ORDER BY place) AS entries
FROM cells
WHERE place IS NOT NULL AND entry <> 0
GROUP BY click_id, vector_size
