-- Each two models' ROC areas on their shared clicks, with the standard error of the difference.
WITH best AS (
    SELECT holdout_id, model_name, max(score) AS score,
           max(max(is_attributed)) OVER (PARTITION BY holdout_id) AS label
    FROM holdout_scores
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
    GROUP BY holdout_id, model_name
),
placements AS (
    SELECT own.holdout_id, own.label, own.model_name, other.model_name AS rival,
           (sum(1 - own.label) OVER rising - sum(1 - own.label) OVER tied / 2)
               / nullif(sum(1 - own.label) OVER pair, 0) AS over_negatives,
           1 - (sum(own.label) OVER rising - sum(own.label) OVER tied / 2)
               / nullif(sum(own.label) OVER pair, 0) AS under_positives
    FROM best own
    JOIN best other ON other.holdout_id = own.holdout_id AND other.model_name != own.model_name
    WINDOW pair AS (PARTITION BY own.model_name, other.model_name),
           tied AS (PARTITION BY own.model_name, other.model_name, own.score),
           rising AS (PARTITION BY own.model_name, other.model_name ORDER BY own.score)
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.label = 1) AS positives, count(*) FILTER (a.label = 0) AS negatives,
       avg(a.over_negatives) FILTER (a.label = 1) AS auc_a,
       avg(b.over_negatives) FILTER (a.label = 1) AS auc_b,
       sqrt(var_samp(a.over_negatives - b.over_negatives) FILTER (a.label = 1) / positives
            + var_samp(a.under_positives - b.under_positives) FILTER (a.label = 0) / negatives)
           AS standard_error,
       CASE WHEN auc_a - auc_b > 1.96 * standard_error THEN model_a
            WHEN auc_b - auc_a > 1.96 * standard_error THEN model_b END AS better
FROM placements a
JOIN placements b
  ON b.holdout_id = a.holdout_id AND b.model_name = a.rival AND b.rival = a.model_name
WHERE a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
