-- uses: prepare_payments
SELECT sender_id, receiver_id, year_month, tx_date, amount, tx_description FROM prepare_payments
