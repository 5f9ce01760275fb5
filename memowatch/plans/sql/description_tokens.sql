-- uses: decode_escapes
SELECT txn_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (SELECT txn_id, string_split(regexp_replace(decoded_description, '\p{Nd}', '', 'g'), ' ') AS tokens
      FROM decode_escapes)
