-- uses: scored_payments
SELECT sender_id, receiver_id, min(year_month) AS first_month, max(year_month) AS last_month,
       count(DISTINCT month_no)::INT AS months, count(*) AS hostile_payments,
       (min(month_no) - lag(max(month_no)) OVER (PARTITION BY sender_id, receiver_id ORDER BY spell) - 1)::INT
           AS quiet_months_before
FROM (SELECT *, month_no - dense_rank() OVER (PARTITION BY sender_id, receiver_id ORDER BY month_no) AS spell
      FROM scored_payments WHERE hostile)
GROUP BY sender_id, receiver_id, spell
