-- uses: clean_descriptions
WITH terms AS (
    SELECT txn_id, lower(unnest(list_append(regexp_extract_all(processed_description, '[A-Za-z]+'), '<bias>'))) AS token
    FROM clean_descriptions
), by_class AS (
    SELECT *, unnest(['toxicity', 'severe_toxicity', 'obscene', 'identity_attack', 'insult', 'threat', 'sexual_explicit',
                      'anger', 'fear', 'joy', 'love', 'neutral', 'sadness', 'surprise']) AS class_name
    FROM terms
)
SELECT txn_id, class_name, coalesce(sum(weight), 0) AS total, 1 / (1 + exp(-total)) AS score
FROM by_class LEFT JOIN token_weights USING (token, class_name)
GROUP BY txn_id, class_name
