WITH clicks AS (
    SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks
), days AS (
    SELECT ip, click_time::DATE AS click_date, count(*) AS clicks, sum(is_attributed) AS installs
    FROM clicks
    GROUP BY ALL
), judged AS (
    SELECT today.*, sum(past.clicks) AS past_clicks, sum(past.installs) AS past_installs
    FROM days AS today
    LEFT JOIN days AS past ON past.ip = today.ip AND past.click_date < today.click_date
    GROUP BY ALL
), tried AS (
    SELECT *, coalesce(past_clicks >= min_clicks AND past_installs = 0, false)::INT AS listed
    FROM (SELECT *, unnest([10, 20, 50, 100, 200, 500]) AS min_clicks FROM judged)
)
SELECT click_date, sum(clicks)::BIGINT AS clicks, sum(installs)::BIGINT AS installs, min_clicks,
       sum(listed)::BIGINT AS blocked_ips, sum(listed * clicks)::BIGINT AS blocked_clicks,
       sum(listed * installs)::BIGINT AS lost_installs
FROM tried
GROUP BY click_date, min_clicks
