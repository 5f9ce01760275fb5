-- uses: abuse_scores_long, scored_payments
WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY round(probability_abuse, 9) DESC, sender_id, receiver_id)::INT AS position
    FROM abuse_scores_long QUALIFY position <= 100
)
SELECT position, row_number() OVER (PARTITION BY position ORDER BY round(toxicity, 9) DESC, txn_id)::INT AS evidence_no,
       sender_id, receiver_id, probability_abuse, txn_id, tx_date, tx_description, toxicity
FROM queue JOIN scored_payments USING (sender_id, receiver_id)
WHERE year_month = (SELECT max(year_month) FROM scored_payments)
QUALIFY evidence_no <= 3
