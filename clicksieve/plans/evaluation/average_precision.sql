-- Each model's average precision, best F1 and the highest threshold that reaches it.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1),
counted AS (
    SELECT *, count(*) OVER at_least AS accepted, sum(is_attributed) OVER at_least AS hits,
           nullif(sum(is_attributed) OVER (PARTITION BY model_name), 0) AS installs
    FROM scores
    WINDOW at_least AS (PARTITION BY model_name ORDER BY score DESC)
),
rated AS (SELECT *, 2 * hits / (accepted + installs) AS f1 FROM counted)
SELECT model_name,
       count(*) FILTER (is_attributed = 1) AS positives,
       avg(hits / accepted) FILTER (is_attributed = 1) AS average_precision,
       max(f1) AS best_f1,
       first(score ORDER BY f1 DESC, score DESC) FILTER (f1 IS NOT NULL) AS best_threshold
FROM rated
GROUP BY model_name
