-- uses: relationship_months
WITH pairs AS (
    SELECT sender_id, receiver_id, count(*) FILTER (toxicity_percentile >= 0.5) AS toxic_months,
           min(year_month) FILTER (toxicity_percentile >= 0.5) AS first_toxic_month,
           sum(num_trans_sum)::BIGINT AS payments, sum(fear_sum)::BIGINT AS fearful_payments
    FROM relationship_months WHERE sender_id <> receiver_id GROUP BY sender_id, receiver_id
)
SELECT own.*, coalesce(back.toxic_months, 0) AS toxic_months_back, back.first_toxic_month AS first_toxic_month_back,
       coalesce(back.payments, 0) AS payments_back, coalesce(back.fearful_payments, 0) AS fearful_payments_back,
       CASE sign(own.first_toxic_month - back.first_toxic_month)
           WHEN -1 THEN 'began' WHEN 0 THEN 'mutual' WHEN 1 THEN 'answered' ELSE 'one-sided' END AS role
FROM pairs own LEFT JOIN pairs back ON back.sender_id = own.receiver_id AND back.receiver_id = own.sender_id
WHERE own.toxic_months > 0
