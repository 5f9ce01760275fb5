-- uses: prepare_payments
SELECT sender_id, receiver_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS payments,
       count(*) FILTER (amount > 0 AND amount <= 1) AS low_value_payments
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, tx_date) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM prepare_payments)
GROUP BY sender_id, receiver_id, window_start
HAVING count(*) >= 5
