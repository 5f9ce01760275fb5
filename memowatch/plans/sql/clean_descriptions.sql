-- uses: description_tokens, segment_words
SELECT txn_id, string_agg(coalesce(segmented, token), ' ' ORDER BY place) AS processed_description
FROM description_tokens LEFT JOIN segment_words USING (token)
GROUP BY txn_id
