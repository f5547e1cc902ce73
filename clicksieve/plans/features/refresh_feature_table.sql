-- The processed train rows after the delivered lines are added.
WITH fields AS (
    SELECT line_id, received_time, string_split(line_text, ',') AS f
    FROM click_lines
    WHERE regexp_full_match(line_text, '[0-9]{0,18}(,[0-9]{0,9}){4},[^,]{19},([^,]{19})?,[01]')
),
loaded AS (
    SELECT line_id, received_time, TRY_CAST(f[1] AS BIGINT) AS ip, TRY_CAST(f[2] AS INT) AS app,
           TRY_CAST(f[3] AS INT) AS device, TRY_CAST(f[4] AS INT) AS os,
           TRY_CAST(f[5] AS INT) AS channel, TRY_CAST(f[6] AS TIMESTAMP) AS click_time,
           TRY_CAST(f[7] AS TIMESTAMP) AS attributed_time, TRY_CAST(f[8] AS INT) AS is_attributed
    FROM fields
    WHERE click_time::VARCHAR = f[6] AND year(click_time) BETWEEN 1900 AND 2999
      AND (f[7] = ''
           OR attributed_time::VARCHAR = f[7] AND year(attributed_time) BETWEEN 1900 AND 2999)
),
all_rows AS (SELECT *, true AS was_stored FROM train_clicks UNION ALL BY NAME SELECT * FROM loaded),
clicks AS (
    SELECT ip, app, device, os, channel, click_time, is_attributed, max(was_stored) AS was_stored
    FROM all_rows
    GROUP BY ALL
),
features AS (
    SELECT *, (click_time::DATE - min(click_time::DATE) OVER ())::INT AS time_index,
           click_time::DATE - min(click_time::DATE) FILTER (was_stored) OVER () AS old_time_index,
           CASE WHEN ip IS NOT NULL
                THEN ln(count(*) OVER (PARTITION BY ip, device, app)) END AS click_count,
           CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS ip_click_count,
           count(was_stored) OVER (PARTITION BY ip) AS old_ip_click_count
    FROM clicks
),
codes AS (
    SELECT was_stored, unnest(['app', 'device', 'os', 'channel']) AS column_name,
           unnest([app, device, os, channel]) AS code
    FROM (FROM clicks UNION ALL BY NAME SELECT DISTINCT *, true AS was_stored FROM test_clicks)
),
dictionary AS (
    SELECT column_name, code,
           (row_number() OVER (
                PARTITION BY column_name
                ORDER BY count(was_stored) DESC,
                         CASE WHEN count(was_stored) = 0 THEN count(*) END DESC, code::VARCHAR
            ) - 1)::INT AS number
    FROM codes
    WHERE code IS NOT NULL
    GROUP BY column_name, code
)
SELECT ip, a.number AS app_index, d.number AS device_index, o.number AS os_index,
       c.number AS channel_index, time_index, second(click_time)::INT AS second_of_minute,
       minute(click_time)::INT AS minute_of_hour, hour(click_time)::INT AS hour_of_day,
       day(click_time)::INT AS day_of_month, click_count, ip_click_count, is_attributed,
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN time_index != old_time_index OR ip_click_count != old_ip_click_count THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM features
JOIN dictionary a ON a.column_name = 'app' AND a.code = app
JOIN dictionary d ON d.column_name = 'device' AND d.code = device
JOIN dictionary o ON o.column_name = 'os' AND o.code = os
JOIN dictionary c ON c.column_name = 'channel' AND c.code = channel
