-- Category codes numbered by their frequency in train and test clicks together.
WITH clicks AS (
    SELECT DISTINCT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS source, * FROM test_clicks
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
)
SELECT column_name, code, clicks, label_index, label_index = width AS all_zero FROM dictionary
