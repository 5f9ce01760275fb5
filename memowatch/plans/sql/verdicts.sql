SELECT sender_id, receiver_id, year_month, label, reviewed_at
FROM case_reviews
WHERE label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY sender_id, receiver_id, year_month ORDER BY reviewed_at DESC, review_id DESC) = 1
