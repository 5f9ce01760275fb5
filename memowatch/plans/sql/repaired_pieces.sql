-- uses: decode_escapes
-- Every word and gap of the decoded descriptions, with its repair if it has one. All targets are tried.
WITH pieces AS (
    SELECT txn_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT txn_id, regexp_extract_all(decoded_description, '[A-Za-z0-9*]+|[^A-Za-z0-9*]+') AS parts FROM decode_escapes)
), unknown AS (
    SELECT DISTINCT piece, lower(piece) AS word FROM pieces
    WHERE regexp_full_match(piece, '[A-Za-z0-9*]{4,}')
      AND lower(piece) NOT IN (SELECT token FROM token_weights UNION SELECT word FROM splitter_words)
), nearest AS (
    SELECT piece, word, token AS repair, levenshtein(word, token)::INT AS distance
    FROM unknown JOIN (FROM token_weights WHERE class_name = 'toxicity' AND weight >= 2.5 AND token <> '<bias>')
      ON levenshtein(word, token) <= if(length(token) < 5, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY piece ORDER BY distance, token) = 1
)
SELECT * FROM pieces LEFT JOIN nearest USING (piece)
