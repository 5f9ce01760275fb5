-- uses: prepare_payments
WITH placed AS (
    SELECT *, row_number() OVER both_ways
                  - row_number() OVER (PARTITION BY sender_id, receiver_id ORDER BY tx_date, txn_id) AS streak,
           lead(txn_id) OVER both_ways IS NULL AS is_last
    FROM prepare_payments WHERE sender_id <> receiver_id
    WINDOW both_ways AS (PARTITION BY least(sender_id, receiver_id), greatest(sender_id, receiver_id)
                         ORDER BY tx_date, txn_id)
)
SELECT sender_id, receiver_id, sum(size)::BIGINT AS payments, count(*) AS streaks, max(size) AS longest_streak,
       first(started_at ORDER BY size DESC, started_at) AS longest_started_at, max(if(is_open, size, 0)) AS open_streak
FROM (SELECT sender_id, receiver_id, count(*) AS size, min(tx_date) AS started_at, bool_or(is_last) AS is_open
      FROM placed GROUP BY sender_id, receiver_id, streak)
GROUP BY sender_id, receiver_id
