-- uses: distinct_payments, description_tokens
SELECT word, count(*) AS occurrences, count(DISTINCT txn_id) AS payments, count(DISTINCT sender_id) AS senders,
       word IN (SELECT word FROM splitter_words) AS in_dictionary
FROM (SELECT txn_id, lower(unnest(regexp_extract_all(token, '[A-Za-z]+'))) AS word FROM description_tokens)
JOIN distinct_payments USING (txn_id)
GROUP BY word
