-- uses: prepare_payments
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(tx_date)), max(tx_date), INTERVAL 1 MONTH)) AS first_day
    FROM prepare_payments
), counted AS (
    SELECT first_day, row_number() OVER (ORDER BY first_day) AS place, count(txn_id) AS payments,
           count(DISTINCT (sender_id, receiver_id)) FILTER (txn_id IS NOT NULL) AS pairs
    FROM calendar LEFT JOIN prepare_payments ON date_trunc('month', tx_date) = first_day
    GROUP BY first_day
)
SELECT strftime(first_day, '%Y%m')::INT AS year_month,
       strftime(first_day - INTERVAL 1 MONTH, '%Y%m')::INT AS previous_month, payments, pairs,
       CASE WHEN payments > 0 THEN place - 1 - max(if(payments = 0, place, 0)) OVER (ORDER BY place) END::INT AS max_lag
FROM counted
