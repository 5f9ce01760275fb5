-- uses: feature_values, model_scores
SELECT sender_id, receiver_id,
       row_number() OVER (PARTITION BY sender_id, receiver_id ORDER BY round(x * weight, 9) DESC, feature)::INT AS reason_no,
       feature, x AS feature_value, x * weight AS contribution, probability_abuse
FROM model_scores
JOIN feature_values USING (sender_id, receiver_id, year_month)
JOIN model_weights USING (model_name, feature)
WHERE model_name = 'long' AND is_latest AND x * weight > 1e-9
QUALIFY reason_no <= 3
