-- The labelled clicks after the delivered lines are merged in.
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
merged AS (
    SELECT ip, app, device, os, channel, click_time,
           min(attributed_time) FILTER (is_attributed = 1) AS attributed_time,
           max(is_attributed) AS is_attributed,
           min(attributed_time) FILTER (is_attributed = 1 AND was_stored) AS old_time,
           max(is_attributed) FILTER (was_stored) AS old_label
    FROM all_rows
    GROUP BY ip, app, device, os, channel, click_time
)
SELECT * EXCLUDE (old_time, old_label),
       CASE WHEN old_label IS NULL THEN 'inserted'
            WHEN old_label = is_attributed AND old_time IS NOT DISTINCT FROM attributed_time
            THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged
