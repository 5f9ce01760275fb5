-- uses: prepare_payments, text_features, toxicity_scores, emotion_labels, sentiment_scores
SELECT txn_id, sender_id, receiver_id, year_month, tx_date, amount,
       f.* EXCLUDE (txn_id), t.* EXCLUDE (txn_id), e.* EXCLUDE (txn_id, emotion), neg, compound, 1 AS num_trans
FROM prepare_payments
JOIN text_features f USING (txn_id)
JOIN toxicity_scores t USING (txn_id)
JOIN emotion_labels e USING (txn_id)
JOIN sentiment_scores USING (txn_id)
