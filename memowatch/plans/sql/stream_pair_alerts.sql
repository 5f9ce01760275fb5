-- uses: scored_payments
SELECT sender_id, receiver_id, first(txn_id ORDER BY tx_date, txn_id) FILTER (triggers) AS trigger_txn_id,
       min(tx_date) FILTER (triggers) AS triggered_at, count(*) AS hostile_payments, max(tx_date) AS last_hostile_at
FROM (SELECT *, tx_date <= lag(tx_date, 2) OVER (PARTITION BY sender_id, receiver_id ORDER BY tx_date, txn_id)
                    + INTERVAL 168 HOUR AS triggers
      FROM scored_payments WHERE hostile)
GROUP BY sender_id, receiver_id
HAVING bool_or(triggers)
