-- uses: distinct_payments, decode_escapes, clean_descriptions
WITH versions AS (
    SELECT txn_id, 1 AS step, tx_description AS body FROM distinct_payments
    UNION ALL SELECT txn_id, 2, decoded_description FROM decode_escapes
    UNION ALL SELECT txn_id, 3, regexp_replace(decoded_description, '\p{Nd}', '', 'g') FROM decode_escapes
    UNION ALL SELECT txn_id, 4, processed_description FROM clean_descriptions
), scored AS (
    SELECT txn_id, step, 1 / (1 + exp(-coalesce(sum(weight), 0))) AS score
    FROM (SELECT txn_id, step, lower(unnest(list_append(regexp_extract_all(body, '[A-Za-z]+'), '<bias>'))) AS token
          FROM versions)
    LEFT JOIN (FROM token_weights WHERE class_name = 'toxicity') USING (token)
    GROUP BY txn_id, step
)
SELECT txn_id, s[1] AS raw_toxicity, s[4] AS toxicity,
       CASE WHEN s[2] >= 0.5 THEN 'escapes' WHEN s[3] >= 0.5 THEN 'digits' ELSE 'splitting' END AS revealed_by
FROM (SELECT txn_id, list(score ORDER BY step) AS s FROM scored GROUP BY txn_id)
WHERE s[1] < 0.5 AND s[4] >= 0.5
