-- uses: prepare_payments
WITH marked AS (
    SELECT *, tx_date > lag(tx_date) OVER (PARTITION BY account_low, account_high ORDER BY tx_date)
                  + INTERVAL 30 MINUTE AS opens
    FROM (SELECT *, least(sender_id, receiver_id) AS account_low, greatest(sender_id, receiver_id) AS account_high
          FROM prepare_payments WHERE sender_id <> receiver_id)
)
SELECT account_low, account_high, min(tx_date) AS started_at, max(tx_date) AS ended_at,
       count(*) FILTER (sender_id = account_low) AS payments_from_low,
       count(*) FILTER (sender_id = account_high) AS payments_from_high
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_low, account_high ORDER BY tx_date) AS conversation
      FROM marked)
GROUP BY account_low, account_high, conversation
