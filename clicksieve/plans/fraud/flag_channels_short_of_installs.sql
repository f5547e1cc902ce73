-- Each channel's installs against those expected from its apps' rates on the other channels.
WITH clicks AS (
    SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks
    WHERE app IS NOT NULL AND channel IS NOT NULL
),
peers AS (
    SELECT own.app, own.channel, avg(other.is_attributed) AS rate
    FROM (SELECT DISTINCT app, channel FROM clicks) own
    JOIN clicks other ON other.app = own.app AND other.channel != own.channel
    GROUP BY ALL
)
SELECT channel, count(*) AS clicks, count(rate) AS compared_clicks,
       count(rate) FILTER (is_attributed = 1) AS compared_installs,
       coalesce(sum(rate), 0) AS expected_installs,
       (compared_installs - expected_installs) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score,
       coalesce(z_score < -3, false) AS flagged
FROM clicks
LEFT JOIN peers USING (app, channel)
GROUP BY channel
