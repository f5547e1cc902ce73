-- Each click with its address's earlier clicks, in all and within the last hour.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT *,
       CASE WHEN ip IS NOT NULL
            THEN count(*) OVER (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            END AS earlier_clicks,
       CASE WHEN ip IS NOT NULL
            THEN count(*) OVER (timeline RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING)
            END AS last_hour_clicks
FROM clicks
WINDOW timeline AS (PARTITION BY ip ORDER BY epoch(click_time)::BIGINT)
