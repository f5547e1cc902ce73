-- Click-to-install delays per channel.
WITH installs AS (
    SELECT channel, date_diff('second', click_time, min(attributed_time)) AS delay
    FROM train_clicks
    WHERE is_attributed = 1
    GROUP BY ip, app, device, os, channel, click_time
),
channels AS (
    SELECT channel, count(*) AS installs, count(*) FILTER (delay >= 0) AS timed,
           count(*) FILTER (delay BETWEEN 0 AND 9) AS instant,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM installs
    GROUP BY channel
)
SELECT channel, installs, installs - timed AS untimed, instant,
       delays[(timed + 1) // 2] AS median_seconds, delays[(9 * timed + 9) // 10] AS p90_seconds
FROM channels
