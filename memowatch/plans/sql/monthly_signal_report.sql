-- uses: scored_payments
SELECT coalesce(year_month, 0) AS year_month, coalesce(emotion, 'all') AS emotion, count(*) AS payments,
       count(*) FILTER (hostile) AS hostile_payments, count(DISTINCT (sender_id, receiver_id)) AS pairs,
       avg(toxicity) AS toxicity_mean, quantile_cont(toxicity, 0.75) AS toxicity_percentile
FROM scored_payments p
GROUP BY CUBE (p.year_month, p.emotion)
HAVING count(*) > 0
