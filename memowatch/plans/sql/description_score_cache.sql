-- uses: distinct_payments, toxicity_scores, emotion_labels
SELECT tx_description, count(*) AS payments, min(posted_at) AS first_posted_at,
       min(COLUMNS(t.* EXCLUDE (txn_id))), min(emotion) AS emotion
FROM distinct_payments JOIN toxicity_scores t USING (txn_id) JOIN emotion_labels USING (txn_id)
GROUP BY tx_description
