-- uses: class_sums
PIVOT (SELECT txn_id, class_name, score FROM class_sums)
ON class_name IN ('toxicity', 'severe_toxicity', 'obscene', 'identity_attack', 'insult', 'threat', 'sexual_explicit')
USING max(score)
