-- Class-weighted mean and spread, and the extremes, of each numeric feature.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
features AS (
    SELECT *,
           (click_time::DATE - min(click_time::DATE) OVER ())::INT AS time_index,
           second(click_time)::INT AS second_of_minute,
           minute(click_time)::INT AS minute_of_hour,
           hour(click_time)::INT AS hour_of_day,
           day(click_time)::INT AS day_of_month,
           CASE WHEN ip IS NOT NULL AND device IS NOT NULL AND app IS NOT NULL
                THEN ln(count(*) OVER (PARTITION BY ip, device, app)) END AS click_count,
           CASE WHEN ip IS NOT NULL
                THEN count(*) OVER (PARTITION BY ip) END AS ip_click_count
    FROM clicks
),
weighted AS (
    SELECT ip, time_index, second_of_minute, minute_of_hour, hour_of_day, day_of_month,
           click_count, ip_click_count,
           CASE WHEN is_attributed = 1
                THEN sum(1 - is_attributed) OVER () / sum(is_attributed) OVER ()
                ELSE 1 END AS weight
    FROM features
    WHERE COLUMNS(['ip', 'app', 'device', 'os', 'channel']) IS NOT NULL
),
cells AS (UNPIVOT weighted ON COLUMNS(* EXCLUDE (weight)) INTO NAME feature VALUE x),
means AS (
    SELECT feature, fsum(weight * x) / fsum(weight) AS weighted_mean FROM cells GROUP BY feature
)
SELECT feature, weighted_mean,
       sqrt(fsum(weight * (x - weighted_mean) ** 2) / fsum(weight)) AS weighted_std,
       min(x) AS min_value, max(x) AS max_value
FROM cells JOIN means USING (feature)
GROUP BY feature, weighted_mean
