-- Quantiles of the address's click count among installs and among other clicks.
WITH clicks AS (SELECT DISTINCT * EXCLUDE (attributed_time) FROM train_clicks),
counted AS (
    SELECT is_attributed, count(*) OVER (PARTITION BY ip) AS ip_click_count
    FROM clicks
    WHERE ip IS NOT NULL
),
labels AS (
    SELECT is_attributed, unnest([10, 25, 50, 75, 90, 99]) AS "percent", count(*) AS clicks,
           list(ip_click_count ORDER BY ip_click_count) AS counts
    FROM counted
    GROUP BY is_attributed
)
SELECT is_attributed, "percent", clicks, counts[("percent" * clicks + 99) // 100] AS ip_click_count
FROM labels
