-- The rows of the submission: one per well-formed prediction line.
WITH predictions AS (
    SELECT TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS click_id,
           TRY_CAST(split_part(line_text, ',', 2) AS DOUBLE) AS probability
    FROM prediction_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18},[0-9]\.[0-9]{10}') AND probability <= 1
)
SELECT click_id, probability AS is_attributed FROM predictions
