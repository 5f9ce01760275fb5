-- uses: prepare_payments
WITH months AS (
    SELECT sender_id, receiver_id, year_month, count(*) AS num_trans_sum, avg(amount) AS amount_mean,
           median(length(tx_description)) AS length_transaction_median, count(DISTINCT tx_day) AS date,
           max(same_day) AS max_trans_in_day, (max(tx_day) - min(tx_day))::INT AS day_between_max_min,
           year_month // 100 * 12 + year_month % 100 AS month_no
    FROM (SELECT *, count(*) OVER (PARTITION BY sender_id, receiver_id, tx_day) AS same_day FROM prepare_payments)
    GROUP BY sender_id, receiver_id, year_month
), carried AS (
    SELECT * EXCLUDE (year_month, max_trans_in_day) FROM months
)
SELECT m.* EXCLUDE (month_no),
       coalesce(COLUMNS(r.* EXCLUDE (sender_id, receiver_id, month_no)), 0) AS 'recip_\0',
       coalesce(COLUMNS(a.* EXCLUDE (sender_id, receiver_id, month_no)), 0) AS 'month_min1_\0',
       coalesce(COLUMNS(b.* EXCLUDE (sender_id, receiver_id, month_no)), 0) AS 'month_min2_\0'
FROM months m
LEFT JOIN carried r ON r.sender_id = m.receiver_id AND r.receiver_id = m.sender_id AND r.month_no = m.month_no
LEFT JOIN carried a ON a.sender_id = m.sender_id AND a.receiver_id = m.receiver_id AND a.month_no = m.month_no - 1
LEFT JOIN carried b ON b.sender_id = m.sender_id AND b.receiver_id = m.receiver_id AND b.month_no = m.month_no - 2
