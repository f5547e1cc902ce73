-- Seconds to the same user's previous and next click on the same app.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
timed AS (
    SELECT *,
           CASE WHEN ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
                THEN epoch(click_time)::BIGINT END AS moment
    FROM clicks
)
SELECT * EXCLUDE (moment),
       moment - max(moment) OVER (peers RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seconds_since_previous,
       min(moment) OVER (peers RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - moment
           AS seconds_to_next
FROM timed
WINDOW peers AS (PARTITION BY ip, app, device, os ORDER BY moment)
