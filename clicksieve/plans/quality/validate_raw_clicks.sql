-- The number of raw rows that break each rule.
WITH labelled AS (
    SELECT *,
           count(DISTINCT is_attributed)
               OVER (PARTITION BY ip, app, device, os, channel, click_time) AS labels
    FROM train_clicks
),
train AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (ip IS NULL) AS null_ip,
           count(*) FILTER (app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL)
               AS null_category,
           count(*) FILTER (is_attributed = 1 AND attributed_time IS NULL) AS install_without_time,
           count(attributed_time) FILTER (is_attributed = 0) AS time_without_install,
           count(*) FILTER (attributed_time < click_time) AS time_before_click,
           count(*) FILTER (labels = 2) AS conflicting_label
    FROM labelled
),
test AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (ip IS NULL) AS null_ip,
           count(*) FILTER (app IS NULL OR device IS NULL OR os IS NULL OR channel IS NULL)
               AS null_category
    FROM test_clicks
)
SELECT 'train_clicks' AS table_name, rule, checked_rows, failed_rows
FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE failed_rows)
UNION ALL
SELECT 'test_clicks', rule, checked_rows, failed_rows
FROM (UNPIVOT test ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE failed_rows)
