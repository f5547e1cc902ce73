WITH clicks AS (
    SELECT DISTINCT 'processed_train' AS table_name, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'processed_test' AS table_name, * FROM test_clicks
), codes AS (
    SELECT [count(DISTINCT app), count(DISTINCT device), count(DISTINCT os),
            count(DISTINCT channel)] AS counts
    FROM clicks
), written AS (
    SELECT table_name, count(*) AS row_count, count(*) - count(ip) AS without_ip
    FROM clicks
    WHERE app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND channel IS NOT NULL
    GROUP BY table_name
), layouts AS (
    SELECT table_name, unnest(range(13))::INT AS position,
           unnest(['ip', 'time_index', 'second_of_minute', 'minute_of_hour', 'hour_of_day',
                   'day_of_month', 'click_count', 'ip_click_count', 'app_vector', 'device_vector',
                   'os_vector', 'channel_vector', last_name]) AS column_name,
           unnest(['bigint', 'int', 'int', 'int', 'int', 'int', 'double', 'bigint', 'vector',
                   'vector', 'vector', 'vector', last_type]) AS data_type
    FROM (VALUES ('processed_train', 'is_attributed', 'int'),
                 ('processed_test', 'click_id', 'bigint')) AS t(table_name, last_name, last_type)
)
SELECT layouts.*, coalesce(row_count, 0) AS row_count,
       CASE WHEN column_name IN ('ip', 'click_count', 'ip_click_count')
            THEN coalesce(without_ip, 0) ELSE 0 END AS null_rows,
       CASE WHEN data_type = 'vector' AND row_count > 0
            THEN (SELECT counts FROM codes)[position - 7] - 1 END::INT AS vector_size
FROM layouts LEFT JOIN written USING (table_name)
