-- The distinct pairs of a click and a score once both feeds have arrived.
WITH predictions AS (
    SELECT TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS click_id,
           TRY_CAST(split_part(line_text, ',', 2) AS DOUBLE) AS probability
    FROM prediction_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18},[0-9]\.[0-9]{10}') AND probability <= 1
)
SELECT DISTINCT click_id, probability, ip, channel, click_time
FROM predictions JOIN test_clicks USING (click_id)
