-- uses: verdicts, scored_payments
SELECT v.sender_id, v.receiver_id, v.year_month, reviewed_at AS confirmed_at,
       count(*) FILTER (p.receiver_id = v.receiver_id) AS later_payments,
       count(*) FILTER (p.receiver_id = v.receiver_id AND hostile) AS later_hostile,
       min(tx_date) FILTER (p.receiver_id = v.receiver_id) AS first_contact_at,
       count(DISTINCT p.receiver_id) FILTER (hostile AND p.receiver_id NOT IN (v.sender_id, v.receiver_id)) AS other_targets
FROM verdicts v LEFT JOIN scored_payments p ON p.sender_id = v.sender_id AND tx_date > reviewed_at
WHERE label = 1
GROUP BY ALL
