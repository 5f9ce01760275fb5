WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(regexp_replace(lower(text),
        '([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}'
        || '\x{20000}-\x{323AF}])', ' \1 ', 'g'), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT text_no, is_item, id, len(words) AS text_words, unnest(words) AS a, unnest(words[2:]) AS b,
        unnest(words[3:]) AS c, unnest(words[4:]) AS d, unnest(words[5:]) AS e
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT text_no, is_item, id, array_to_string([a, b, c, d, e][:width], ' ') AS shingle
    FROM windows JOIN (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item)
      ON [a, b, c, d, e][width] IS NOT NULL AND (NOT is_item OR width = least(text_words, 5))
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.text_no, d.id, i.text_no, i.id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
