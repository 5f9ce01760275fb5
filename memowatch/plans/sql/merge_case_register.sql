-- uses: backfill_monthly_scores, verdicts
SELECT c.*, CASE label WHEN 1 THEN 'confirmed' WHEN 0 THEN 'cleared' ELSE 'open' END AS status
FROM (SELECT sender_id, receiver_id, min(year_month) AS first_month, max(year_month) AS last_month,
             count(*) AS alert_months, max(probability_abuse) AS peak_probability
      FROM backfill_monthly_scores WHERE probability_abuse >= 0.5 GROUP BY ALL) c
LEFT JOIN verdicts v ON v.sender_id = c.sender_id AND v.receiver_id = c.receiver_id AND v.year_month = last_month
