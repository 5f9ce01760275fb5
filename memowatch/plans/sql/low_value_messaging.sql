-- uses: prepare_payments
WITH months AS (
    SELECT sender_id, receiver_id, year_month, count(*) AS payments, count(*) FILTER (is_message) AS messages,
           sum(amount) FILTER (is_message) AS message_amount,
           (sum(length(tx_description)) FILTER (is_message))::BIGINT AS message_characters
    FROM (SELECT *, amount > 0 AND amount <= 1 AND tx_description <> '' AS is_message FROM prepare_payments)
    WHERE sender_id <> receiver_id
    GROUP BY ALL
)
SELECT m.*, coalesce(r.payments, 0) AS replies
FROM months m
LEFT JOIN months r ON r.sender_id = m.receiver_id AND r.receiver_id = m.sender_id AND r.year_month = m.year_month
WHERE m.messages >= 5
