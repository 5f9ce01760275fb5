-- uses: model_scores
SELECT sender_id, receiver_id, probability_non_abuse, probability_abuse
FROM model_scores WHERE model_name = 'long' AND is_latest
