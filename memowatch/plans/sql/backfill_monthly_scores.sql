-- uses: model_scores, month_coverage
SELECT sender_id, receiver_id, year_month, probability_abuse
FROM model_scores JOIN month_coverage USING (year_month)
WHERE model_name = 'long' AND max_lag >= 2
