-- Every click with the smoothed install rates of its values on earlier days.
WITH clicks AS (
    SELECT DISTINCT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME
    SELECT DISTINCT 'test' AS source, * FROM test_clicks
),
numbered AS MATERIALIZED (SELECT *, click_time::DATE AS day, row_number() OVER () AS n FROM clicks),
facets AS (
    SELECT n, day, is_attributed, unnest(['all', 'ip', 'app', 'device', 'os', 'channel']) AS name,
           unnest([0, ip, app, device, os, channel]) AS value
    FROM numbered
),
daily AS (
    SELECT name, value, day, count(is_attributed) AS clicks, sum(is_attributed) AS installs
    FROM facets
    GROUP BY ALL
),
past AS (
    SELECT n, f.name, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(installs), 0) AS installs
    FROM facets f
    LEFT JOIN daily d ON d.name = f.name AND d.value = f.value AND d.day < f.day
    GROUP BY ALL
),
overall AS (SELECT n, installs / nullif(clicks, 0) AS overall_rate FROM past WHERE name = 'all'),
rates AS (
    SELECT *, (installs + 20 * overall_rate) / (clicks + 20) AS rate
    FROM past
    JOIN overall USING (n)
)
SELECT source, click_id, ip, app, device, os, channel, click_time, is_attributed, overall_rate,
       max(rate) FILTER (name = 'ip') AS ip_rate,
       max(rate) FILTER (name = 'app') AS app_rate,
       max(rate) FILTER (name = 'device') AS device_rate,
       max(rate) FILTER (name = 'os') AS os_rate,
       max(rate) FILTER (name = 'channel') AS channel_rate
FROM numbered
JOIN rates USING (n)
GROUP BY ALL
