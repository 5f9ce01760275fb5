-- uses: distinct_payments, prepare_payments, relationship_months
SELECT * FROM relationship_months JOIN (
    SELECT p.sender_id, p.receiver_id, year_month,
           CASE WHEN max(posted_at) < '2024-02-01' THEN 'kept'
                WHEN min(posted_at) < '2024-02-01' THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM prepare_payments p JOIN distinct_payments USING (txn_id) GROUP BY ALL
) USING (sender_id, receiver_id, year_month)
