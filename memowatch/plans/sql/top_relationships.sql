-- uses: model_scores
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY round(probability_abuse, 9) DESC, sender_id, receiver_id)::INT
           AS position,
       sender_id, receiver_id, probability_non_abuse, probability_abuse
FROM model_scores WHERE is_latest
QUALIFY position <= 5
