-- uses: model_scores, verdicts
WITH outcomes AS (
    SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here,
           count(*) FILTER (label = 0) OVER (PARTITION BY model_name ORDER BY score)
               - count(*) FILTER (label = 0) OVER (PARTITION BY model_name, score) / 2 AS cleared_beaten
    FROM (SELECT model_name, label, round(probability_abuse, 9) AS score
          FROM model_scores JOIN verdicts USING (sender_id, receiver_id, year_month) WHERE is_latest)
)
SELECT model_name, count(label) AS reviewed, count(*) FILTER (label = 1) AS confirmed,
       avg(label) FILTER (score >= 0.5) AS precision, avg((score >= 0.5)::INT) FILTER (label = 1) AS recall,
       2 * count(*) FILTER (label = 1 AND score >= 0.5) / nullif(confirmed + count(*) FILTER (score >= 0.5), 0) AS f1,
       avg(precision_here) FILTER (label = 1) AS auc_pr,
       avg(cleared_beaten) FILTER (label = 1) / nullif(reviewed - confirmed, 0) AS roc_auc
FROM (VALUES ('long'), ('short')) m(model_name) LEFT JOIN outcomes USING (model_name)
GROUP BY model_name
