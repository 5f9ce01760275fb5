-- uses: abuse_scores_long, abuse_scores_short
SELECT sender_id, receiver_id, l.probability_abuse AS probability_long, s.probability_abuse AS probability_short,
       if(probability_long >= 0.5, 'long', 'short') AS flagged_by
FROM abuse_scores_long l JOIN abuse_scores_short s USING (sender_id, receiver_id)
WHERE (probability_long >= 0.5) <> (probability_short >= 0.5)
