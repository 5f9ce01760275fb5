-- uses: scored_payments
SELECT receiver_id, year_month, count(*) AS payments, count(DISTINCT sender_id) AS senders,
       count(*) FILTER (hostile) AS hostile_payments, count(DISTINCT sender_id) FILTER (hostile) AS hostile_senders,
       count(DISTINCT sender_id) FILTER (year_month = first_hostile) AS new_hostile_senders
FROM (SELECT *, min(year_month) FILTER (hostile) OVER (PARTITION BY sender_id, receiver_id) AS first_hostile
      FROM scored_payments WHERE sender_id <> receiver_id)
GROUP BY receiver_id, year_month
HAVING hostile_payments > 0
