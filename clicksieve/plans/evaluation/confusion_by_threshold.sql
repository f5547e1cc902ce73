-- What each model would accept and reject at cut-offs from 5% to 95%.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
tried AS (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM scores),
decided AS (SELECT *, score > cutoff_percent::DOUBLE / 100 AS accepted FROM tried)
SELECT model_name, cutoff_percent,
       count(*) FILTER (accepted AND is_attributed = 1) AS true_positives,
       count(*) FILTER (accepted AND is_attributed = 0) AS false_positives,
       count(*) FILTER (NOT accepted AND is_attributed = 0) AS true_negatives,
       count(*) FILTER (NOT accepted AND is_attributed = 1) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM decided
GROUP BY model_name, cutoff_percent
