-- Each train click with a weight that gives both classes equal totals.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT ip, app, device, os, channel, click_time, is_attributed AS label,
       CASE WHEN is_attributed = 1
            THEN sum(1 - is_attributed) OVER () / sum(is_attributed) OVER ()
            ELSE 1 END AS attrib_weights
FROM clicks
