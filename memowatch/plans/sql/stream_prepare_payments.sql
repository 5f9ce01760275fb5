-- uses: distinct_payments, prepare_payments
SELECT p.*, date_trunc('month', posted_at) > p.tx_date AS after_month_end
FROM prepare_payments p JOIN distinct_payments USING (txn_id)
