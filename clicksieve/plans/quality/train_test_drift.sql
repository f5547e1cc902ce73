-- How far train and test clicks differ in addresses and category codes.
WITH clicks AS (
    SELECT DISTINCT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS source, * FROM test_clicks
),
codes AS (
    SELECT 'app' AS column_name, app AS code, source FROM clicks
    UNION ALL SELECT 'device', device, source FROM clicks
    UNION ALL SELECT 'os', os, source FROM clicks
    UNION ALL SELECT 'channel', channel, source FROM clicks
    UNION ALL SELECT 'ip', ip, source FROM clicks
),
counts AS (
    SELECT column_name, code,
           count(*) FILTER (source = 'train') AS train, count(*) FILTER (source = 'test') AS test
    FROM codes
    WHERE code IS NOT NULL
    GROUP BY column_name, code
),
shares AS (
    SELECT *,
           train / nullif(sum(train) OVER (PARTITION BY column_name), 0) AS train_share,
           test / nullif(sum(test) OVER (PARTITION BY column_name), 0) AS test_share
    FROM counts
)
SELECT column_name,
       count(*) FILTER (train > 0 AND test > 0) AS shared_codes,
       count(*) FILTER (test = 0) AS train_only_codes,
       count(*) FILTER (train = 0) AS test_only_codes,
       coalesce(sum(test) FILTER (train = 0), 0)::BIGINT AS unseen_test_clicks,
       sum(abs(train_share - test_share)) / 2 AS distance
FROM (VALUES ('ip'), ('app'), ('device'), ('os'), ('channel')) AS compared (column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
