-- Shape before and after cleaning, and time limits, of each raw click table.
WITH shapes (table_name, row_count, column_count, clean_row_count, clean_column_count,
             first_click, last_click) AS (
    SELECT 'train_clicks', count(*), 8,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)),
           7, min(click_time), max(click_time)
    FROM train_clicks
    UNION ALL
    SELECT 'test_clicks', count(*), 7,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM test_clicks)),
           7, min(click_time), max(click_time)
    FROM test_clicks
    UNION ALL
    SELECT 'train_sample', count(*), 8,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_sample)),
           7, min(click_time), max(click_time)
    FROM train_sample
    UNION ALL
    SELECT 'test_sample', count(*), 7,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM test_sample)),
           7, min(click_time), max(click_time)
    FROM test_sample
)
SELECT *, strftime(first_click, '%Y-%m-%d %H:%M:%S') AS first_click_text FROM shapes
