-- How much of each channel's traffic the removal of repeats discards.
WITH raw AS (
    SELECT *,
           count(*) OVER (PARTITION BY ip, app, device, os, channel, click_time, is_attributed)
               AS copies
    FROM train_clicks
)
SELECT channel,
       count(*) AS raw_rows,
       count(DISTINCT (ip, app, device, os, click_time, attributed_time, is_attributed))
           AS distinct_rows,
       count(DISTINCT (ip, app, device, os, click_time, is_attributed)) AS clicks,
       count(*) FILTER (is_attributed = 1) AS raw_installs,
       count(DISTINCT (ip, app, device, os, click_time)) FILTER (is_attributed = 1) AS installs,
       max(copies) AS most_copies,
       (raw_rows - clicks) / raw_rows AS removed_share
FROM raw
GROUP BY channel
