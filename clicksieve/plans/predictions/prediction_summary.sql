-- Good and bad lines of a prediction file, and its lowest, highest and mean probability.
WITH predictions AS (
    SELECT TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS click_id,
           TRY_CAST(split_part(line_text, ',', 2) AS DOUBLE) AS probability
    FROM prediction_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18},[0-9]\.[0-9]{10}') AND probability <= 1
)
SELECT count(*) AS predictions, (SELECT count(*) FROM prediction_lines) - count(*) AS bad_lines,
       min(probability) AS min_probability, max(probability) AS max_probability,
       avg(probability) AS mean_probability
FROM predictions
