-- uses: abuse_scores_long
SELECT sender_id, count(*) AS receivers, count(*) FILTER (probability_abuse >= 0.5) AS flagged_receivers,
       max(probability_abuse) AS max_probability,
       first(receiver_id ORDER BY round(probability_abuse, 9) DESC, receiver_id) AS top_receiver_id
FROM abuse_scores_long WHERE sender_id <> receiver_id GROUP BY sender_id
