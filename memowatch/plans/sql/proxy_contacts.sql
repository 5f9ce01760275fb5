-- uses: verdicts, scored_payments
SELECT c.sender_id, c.receiver_id, p.sender_id AS via_id, count(*) AS relayed_payments,
       count(*) FILTER (hostile) AS hostile_payments, min(tx_date) AS first_relayed_at
FROM (SELECT DISTINCT sender_id, receiver_id FROM verdicts WHERE label = 1) c
JOIN scored_payments p ON p.receiver_id = c.receiver_id AND p.sender_id NOT IN (c.sender_id, c.receiver_id)
WHERE EXISTS (FROM scored_payments f
              WHERE f.sender_id = c.sender_id AND f.receiver_id = p.sender_id
                AND f.tx_date < p.tx_date AND p.tx_date <= f.tx_date + INTERVAL 168 HOUR)
GROUP BY ALL
