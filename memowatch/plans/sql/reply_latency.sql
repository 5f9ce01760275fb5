-- uses: prepare_payments
SELECT p.txn_id, p.sender_id, p.receiver_id, r.txn_id AS reply_txn_id,
       date_diff('microsecond', p.tx_date, r.tx_date) / 1e6 AS reply_seconds
FROM prepare_payments p
ASOF LEFT JOIN (SELECT sender_id, receiver_id, tx_date, min(txn_id) AS txn_id FROM prepare_payments GROUP BY ALL) r
  ON r.sender_id = p.receiver_id AND r.receiver_id = p.sender_id AND r.tx_date > p.tx_date
WHERE p.sender_id <> p.receiver_id
