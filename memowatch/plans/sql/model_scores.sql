-- uses: feature_values
-- Both stored models on every pair-month. The constant is the weight of a feature that is always 1.
SELECT model_name, sender_id, receiver_id, year_month, sum(weight * x) AS logit,
       1 / (1 + exp(-logit)) AS probability_abuse, 1 - probability_abuse AS probability_non_abuse,
       year_month = max(year_month) OVER () AS is_latest
FROM (
    SELECT sender_id, receiver_id, year_month, feature, x FROM feature_values
    UNION ALL SELECT DISTINCT sender_id, receiver_id, year_month, '<bias>', 1 FROM feature_values
)
JOIN model_weights USING (feature)
WHERE model_name IN ('long', 'short')
GROUP BY model_name, sender_id, receiver_id, year_month
