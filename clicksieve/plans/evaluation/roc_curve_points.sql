-- Each model's ROC curve, with one point per distinct score.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
counted AS (
    SELECT model_name, score AS threshold,
           count(*) FILTER (is_attributed = 1) OVER at_least AS true_positives,
           count(*) FILTER (is_attributed = 0) OVER at_least AS false_positives,
           count(*) FILTER (is_attributed = 1) OVER (PARTITION BY model_name) AS positives,
           count(*) FILTER (is_attributed = 0) OVER (PARTITION BY model_name) AS negatives
    FROM scores
    WINDOW at_least AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT DISTINCT model_name, threshold, true_positives, false_positives,
       true_positives / nullif(positives, 0) AS true_positive_rate,
       false_positives / nullif(negatives, 0) AS false_positive_rate
FROM counted
