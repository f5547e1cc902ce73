-- Each user's clicks cut into journeys at pauses of more than half an hour.
WITH clicks AS (
    SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks
    WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
),
paused AS (
    SELECT *,
           date_diff('second', lag(click_time) OVER by_time, click_time) AS pause
    FROM clicks
    WINDOW by_time AS (PARTITION BY ip, device, os ORDER BY click_time)
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER by_time AS journey_number
    FROM paused
    WINDOW by_time AS (PARTITION BY ip, device, os ORDER BY click_time)
)
SELECT ip, device, os, journey_number, min(click_time) AS journey_start,
       max(click_time) AS journey_end, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
       count(DISTINCT app) AS apps
FROM numbered
GROUP BY ip, device, os, journey_number
