-- uses: distinct_payments
SELECT coalesce(year(p.tx_date) * 100 + month(p.tx_date), 0)::INT AS year_month,
       count(*) AS delivered_rows,
       count(DISTINCT txn_id) AS payments,
       count(DISTINCT txn_id) FILTER (p.sender_id IS NULL OR p.receiver_id IS NULL) AS missing_party,
       count(DISTINCT txn_id) FILTER (d.tx_description = '') AS empty_description,
       count(DISTINCT txn_id) FILTER (d.amount IS NULL) AS bad_amount,
       count(DISTINCT txn_id) FILTER (p.posted_at > p.tx_date + INTERVAL 24 HOUR) AS posted_late,
       count(DISTINCT txn_id)
           - count(DISTINCT (p.tx_description, p.sender_id, p.receiver_id, p.tx_date, p.amount)) AS lookalikes
FROM payments p JOIN distinct_payments d USING (txn_id)
GROUP BY 1
