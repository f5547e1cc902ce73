-- Predicted against observed install rates per model and tenth of the score range.
WITH scores AS (SELECT * FROM holdout_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1)
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS clicks,
       sum(is_attributed)::BIGINT AS installs, avg(score) AS mean_score,
       installs / clicks AS install_rate, avg((score - is_attributed) ** 2) AS squared_error
FROM scores
GROUP BY model_name, band
