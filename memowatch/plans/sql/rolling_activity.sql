-- uses: scored_payments
SELECT d.sender_id, d.receiver_id, d.tx_day, count(*) AS payments, count(DISTINCT p.tx_day) AS active_days,
       max(same_day) AS max_trans_in_day, count(*) FILTER (hostile) AS hostile_payments, avg(toxicity) AS toxicity_mean
FROM (SELECT DISTINCT sender_id, receiver_id, tx_day FROM scored_payments) d
JOIN (SELECT *, count(*) OVER (PARTITION BY sender_id, receiver_id, tx_day) AS same_day FROM scored_payments) p
  ON p.sender_id = d.sender_id AND p.receiver_id = d.receiver_id AND p.tx_day BETWEEN d.tx_day - 29 AND d.tx_day
GROUP BY ALL
