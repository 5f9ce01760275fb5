-- uses: distinct_payments
-- DuckDB lacks the Lowercase and Uppercase properties, so their commonest non-letter members are listed.
WITH classified AS (
    SELECT txn_id, tx_description AS t, regexp_extract_all(t, '[^\t-\r\x1c-\x20\x85\pZ]+') AS words,
           '[\p{Ll}ªºʰ-ʸⅰ-ⅿⓐ-ⓩ]' AS lower_letter, '[\p{Lu}Ⅰ-ⅯⒶ-Ⓩ]' AS upper_letter,
           regexp_matches(t, lower_letter) AND NOT regexp_matches(t, upper_letter || '|\p{Lt}') AS is_lower,
           regexp_matches(t, upper_letter) AND NOT regexp_matches(t, lower_letter || '|\p{Lt}') AS is_upper,
           regexp_matches(t[2:], lower_letter) AND NOT regexp_matches(t[2:], upper_letter || '|\p{Lt}') AS ordinary
    FROM distinct_payments
)
SELECT txn_id, length(t)::INT AS length_transaction, (NOT is_upper AND NOT ordinary)::INT AS mixedcase,
       is_lower::INT AS lowercase, is_upper::INT AS upper_case, len(words)::INT AS number_words,
       regexp_matches(t, '[[:punct:]]')::INT AS punctuation_found,
       regexp_full_match(t, '[[:punct:]\p{Nd}]+')::INT AS all_punctuation_or_number,
       regexp_matches(t, '\p{Nd}')::INT AS number_contains,
       coalesce(list_max([length(w) FOR w IN words]), 0)::INT AS longest_word,
       if(t = '', 0, len(words) / length(t)) AS words_prop_length
FROM classified
