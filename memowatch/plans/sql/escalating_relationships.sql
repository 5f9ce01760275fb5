-- uses: scored_payments
WITH months AS (
    SELECT sender_id, receiver_id, year_month, month_no, count(*) FILTER (hostile) AS n, max(threat) AS max_threat
    FROM scored_payments GROUP BY ALL
)
SELECT m.sender_id, m.receiver_id, m.year_month, m.n AS hostile_payments,
       coalesce(a.n, 0) AS month_min1_hostile, coalesce(b.n, 0) AS month_min2_hostile, m.max_threat
FROM months m
LEFT JOIN months a ON a.sender_id = m.sender_id AND a.receiver_id = m.receiver_id AND a.month_no = m.month_no - 1
LEFT JOIN months b ON b.sender_id = m.sender_id AND b.receiver_id = m.receiver_id AND b.month_no = m.month_no - 2
WHERE m.n > month_min1_hostile AND month_min1_hostile > month_min2_hostile
