-- uses: repaired_pieces, distinct_payments
SELECT word, repair, distance, count(*) AS occurrences, count(DISTINCT txn_id) AS payments,
       count(DISTINCT sender_id) AS senders
FROM repaired_pieces JOIN distinct_payments USING (txn_id)
WHERE repair IS NOT NULL
GROUP BY word, repair, distance
