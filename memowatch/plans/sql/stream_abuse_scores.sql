-- uses: model_scores
SELECT sender_id, receiver_id, year_month, probability_non_abuse, probability_abuse
FROM model_scores WHERE model_name = 'short' AND is_latest
