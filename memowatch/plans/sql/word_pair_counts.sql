-- uses: decode_escapes
WITH phrases AS (
    SELECT DISTINCT [lower(word) FOR word IN regexp_extract_all(body, '[A-Za-z]+')] AS words
    FROM (SELECT regexp_replace(decoded_description, '\p{Nd}', '', 'g') AS body FROM decode_escapes)
    WHERE regexp_matches(body, '[A-Za-z] [A-Za-z]')
)
SELECT previous, word, count(*) AS uses
FROM (SELECT unnest(list_prepend('', words[:-2])) AS previous, unnest(words) AS word FROM phrases)
GROUP BY previous, word
