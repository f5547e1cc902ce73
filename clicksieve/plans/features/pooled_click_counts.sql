-- Count features of the test clicks over train and test traffic, with null as a value.
WITH clicks AS (
    SELECT DISTINCT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS source, * FROM test_clicks
)
SELECT click_id,
       ln(count(*) OVER (PARTITION BY ip, device, app)) AS click_count,
       count(*) OVER (PARTITION BY ip) AS ip_click_count
FROM clicks
QUALIFY source = 'test'
