-- uses: feature_values, model_scores
-- Under a logistic model, a walk is a running sum of weighted distances from the mean.
WITH moves AS (
    SELECT sender_id, receiver_id, feature, x, logit, probability_abuse,
           weight * (x - avg(x) OVER (PARTITION BY feature)) AS move
    FROM model_scores
    JOIN feature_values USING (sender_id, receiver_id, year_month)
    JOIN model_weights USING (model_name, feature)
    WHERE model_name = 'long' AND is_latest
), walks AS (
    SELECT *, logit - sum(move) OVER walk AS outset,
           outset + sum(move) OVER (walk ORDER BY sha256('0 ' || draw || ' ' || feature)) AS forwards,
           outset + sum(move) OVER (walk ORDER BY sha256('0 ' || draw || ' ' || feature) DESC) AS backwards
    FROM (SELECT *, unnest(range(4)) AS draw FROM moves WHERE probability_abuse >= 0.5)
    WINDOW walk AS (PARTITION BY sender_id, receiver_id, draw)
)
SELECT sender_id, receiver_id, feature, min(x) AS feature_value,
       avg(1 / (1 + exp(-reached)) - 1 / (1 + exp(move - reached))) AS contribution,
       avg(1 / (1 + exp(-outset))) AS base, min(probability_abuse) AS probability_abuse
FROM (SELECT *, unnest([forwards, backwards]) AS reached FROM walks)
GROUP BY sender_id, receiver_id, feature
