-- uses: prepare_payments
SELECT sender_id, receiver_id, tx_day, count(*) AS payments, sum(amount) AS amount_sum,
       min(tx_date) AS first_tx_date, max(tx_date) AS last_tx_date
FROM prepare_payments GROUP BY ALL
