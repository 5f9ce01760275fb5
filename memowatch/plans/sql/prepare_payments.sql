-- uses: distinct_payments
SELECT txn_id, sender_id, receiver_id, tx_date, tx_date::DATE AS tx_day,
       (year(tx_date) * 100 + month(tx_date))::INT AS year_month,
       tx_description, coalesce(amount, 0) AS amount, amount IS NOT NULL AS amount_valid
FROM distinct_payments
WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND tx_date IS NOT NULL
