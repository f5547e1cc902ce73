-- Each model's ROC area, from the rank sum of its installs.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT model_name,
       count(*) FILTER (is_attributed = 1) AS positives,
       count(*) FILTER (is_attributed = 0) AS negatives,
       (sum(mid_rank * is_attributed) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name
