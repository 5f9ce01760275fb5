-- uses: distinct_payments
-- DuckDB has no table of character names, so a named escape counts as broken here.
WITH pieces AS (
    SELECT txn_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT txn_id, regexp_extract_all(tx_description,
                     '(?s)[^\\]+|\\(u|U0000)[dD][89abAB][[:xdigit:]]{2}\\(u|U0000)[dD][c-fC-F][[:xdigit:]]{2}'
                     || '|\\([0-7]{1,3}|x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8}|.?)') AS parts
          FROM distinct_payments WHERE contains(tx_description, '\'))
), translated AS (
    SELECT txn_id, place,
           CASE WHEN regexp_full_match(piece, '\\[uU].+\\.+')
                    THEN 65536 + (('0x' || right(split_part(piece, '\', 2), 4))::BIGINT - 55296) * 1024
                         + ('0x' || right(piece, 4))::BIGINT - 56320
                WHEN regexp_full_match(piece, '\\[xuU].+') THEN ('0x' || piece[3:])::BIGINT
                WHEN regexp_full_match(piece, '\\[0-7]+')
                    THEN piece[2:]::INT // 100 * 64 + piece[2:]::INT // 10 % 10 * 8 + piece[2:]::INT % 10
                ELSE MAP {'\\': 92, '\''': 39, '\"': 34, '\a': 7, '\b': 8, '\f': 12, '\n': 10, '\r': 13, '\t': 9,
                          '\v': 11}[piece] END AS code,
           CASE WHEN piece IN ('\', '\x', '\u', '\U', '\N') OR code > 1114111 OR code BETWEEN 55296 AND 57343 THEN NULL
                WHEN code IS NOT NULL THEN chr(code::INT)
                WHEN piece = '\' || chr(10) THEN ''
                ELSE piece END AS meaning
    FROM pieces
), joined AS (
    SELECT txn_id, string_agg(meaning, '' ORDER BY place) AS decoded, bool_or(meaning IS NULL) AS failed
    FROM translated GROUP BY txn_id
)
SELECT txn_id, CASE WHEN NOT failed THEN decoded ELSE tx_description END AS decoded_description,
       coalesce(failed, false) AS decode_failed
FROM distinct_payments LEFT JOIN joined USING (txn_id)
