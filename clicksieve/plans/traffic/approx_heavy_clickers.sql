-- The addresses that each make up at least a thousandth of the raw log.
SELECT ip, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM train_clicks
WHERE ip IS NOT NULL
GROUP BY ip
QUALIFY estimated_rows * 1000 >= total_rows
