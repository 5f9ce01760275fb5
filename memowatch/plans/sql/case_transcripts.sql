-- uses: abuse_scores_long, scored_payments
SELECT c.sender_id, c.receiver_id,
       row_number() OVER (PARTITION BY c.sender_id, c.receiver_id ORDER BY tx_date, txn_id) AS line_no, txn_id,
       if(p.sender_id = c.sender_id, 'sent', 'reply') AS direction, tx_date, amount, tx_description, toxicity
FROM abuse_scores_long c JOIN scored_payments p
  ON least(p.sender_id, p.receiver_id) = least(c.sender_id, c.receiver_id)
 AND greatest(p.sender_id, p.receiver_id) = greatest(c.sender_id, c.receiver_id)
WHERE probability_abuse >= 0.5 AND month_no >= (SELECT max(month_no) - 2 FROM scored_payments)
