-- The codes of the later clicks that no train click has.
WITH known AS (
    UNPIVOT train_clicks ON app, device, os, channel INTO NAME column_name VALUE code
),
used AS (
    UNPIVOT (SELECT DISTINCT * FROM later_clicks)
    ON app, device, os, channel INTO NAME column_name VALUE code
)
SELECT column_name, code, count(*) AS clicks, count(DISTINCT ip) AS addresses,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM used ANTI JOIN known USING (column_name, code)
GROUP BY column_name, code
