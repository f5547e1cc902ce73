-- Test clicks encoded with dictionaries from the train clicks alone.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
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
)
SELECT click_id, a.label_index AS app_index, d.label_index AS device_index,
       o.label_index AS os_index, c.label_index AS channel_index,
       CASE WHEN app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL THEN 'null_code'
            WHEN app_index + device_index + os_index + channel_index IS NULL THEN 'unseen_code'
            ELSE 'encoded' END AS status
FROM (SELECT DISTINCT * FROM test_clicks)
LEFT JOIN dictionary a ON a.column_name = 'app' AND a.code = app
LEFT JOIN dictionary d ON d.column_name = 'device' AND d.code = device
LEFT JOIN dictionary o ON o.column_name = 'os' AND o.code = os
LEFT JOIN dictionary c ON c.column_name = 'channel' AND c.code = channel
