-- uses: scored_payments, toxicity_scores
SELECT txn_id, sender_id, receiver_id, tx_date, list(class_name ORDER BY class_name) AS classes, toxicity, threat
FROM (UNPIVOT toxicity_scores ON COLUMNS(* EXCLUDE (txn_id)) INTO NAME class_name VALUE score)
JOIN scored_payments USING (txn_id)
WHERE score >= 0.5
GROUP BY ALL
