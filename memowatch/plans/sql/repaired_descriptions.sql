-- uses: repaired_pieces
SELECT txn_id, list(word ORDER BY place) FILTER (repair IS NOT NULL) AS words,
       list(repair ORDER BY place) FILTER (repair IS NOT NULL) AS repairs,
       string_agg(coalesce(repair, piece), '' ORDER BY place) AS decoded_description
FROM repaired_pieces
GROUP BY txn_id
HAVING count(repair) > 0
