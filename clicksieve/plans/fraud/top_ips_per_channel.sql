-- The ten addresses with the most clicks on each channel.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks)
SELECT channel,
       (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, ip))::INT AS place,
       ip, count(*) AS clicks, sum(is_attributed)::BIGINT AS installs,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS click_share
FROM clicks
WHERE ip IS NOT NULL AND channel IS NOT NULL
GROUP BY channel, ip
QUALIFY place <= 10
