-- The ROC area per model and channel, from the rank sum of the installs.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_name, channel ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, channel, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT model_name, channel,
       count(*) FILTER (is_attributed = 1) AS positives,
       count(*) FILTER (is_attributed = 0) AS negatives,
       avg(score) AS mean_score,
       (sum(mid_rank * is_attributed) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name, channel
