-- Missing values per column of the distinct train and test clicks.
WITH train AS (
    SELECT count(*) AS clicks, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
),
test AS (
    SELECT count(*) AS clicks, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT DISTINCT * FROM test_clicks)
)
SELECT 'train_clicks' AS table_name, column_name, clicks, null_clicks
FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (clicks)) INTO NAME column_name VALUE null_clicks)
UNION ALL
SELECT 'test_clicks', column_name, clicks, null_clicks
FROM (UNPIVOT test ON COLUMNS(* EXCLUDE (clicks)) INTO NAME column_name VALUE null_clicks)
