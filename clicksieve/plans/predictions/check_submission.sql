-- The click ids that a prediction file invents, misses, contradicts or repeats.
WITH predictions AS (
    SELECT TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS click_id,
           TRY_CAST(split_part(line_text, ',', 2) AS DOUBLE) AS probability
    FROM prediction_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18},[0-9]\.[0-9]{10}') AND probability <= 1
),
lines AS (
    SELECT click_id, count(*) AS line_count, count(DISTINCT probability) AS probabilities
    FROM predictions
    GROUP BY click_id
),
expected AS (SELECT DISTINCT click_id, true AS known FROM test_clicks)
SELECT click_id,
       CASE WHEN known IS NULL THEN 'unknown'
            WHEN probabilities IS NULL THEN 'missing'
            WHEN probabilities > 1 THEN 'conflicting'
            WHEN lines.line_count > 1 THEN 'repeated' END AS problem,
       coalesce(lines.line_count, 0) AS line_count
FROM lines FULL JOIN expected USING (click_id)
WHERE problem IS NOT NULL
