-- uses: prepare_payments, toxicity_scores, emotion_labels
SELECT p.*, t.* EXCLUDE (txn_id), emotion, toxicity >= 0.5 AS hostile, year(tx_date) * 12 + month(tx_date) AS month_no
FROM prepare_payments p JOIN toxicity_scores t USING (txn_id) JOIN emotion_labels USING (txn_id)
