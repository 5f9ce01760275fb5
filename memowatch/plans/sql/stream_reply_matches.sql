-- uses: scored_payments
SELECT m.txn_id, r.txn_id AS reply_txn_id, m.sender_id, m.receiver_id,
       date_diff('microsecond', m.tx_date, r.tx_date) / 1e6 AS reply_seconds,
       r.emotion AS reply_emotion, r.hostile AS reply_hostile
FROM scored_payments m JOIN scored_payments r ON r.sender_id = m.receiver_id AND r.receiver_id = m.sender_id
WHERE m.hostile AND m.sender_id <> m.receiver_id AND r.tx_date > m.tx_date AND r.tx_date <= m.tx_date + INTERVAL 24 HOUR
