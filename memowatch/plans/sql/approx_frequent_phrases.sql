-- uses: clean_descriptions, toxicity_scores
SELECT phrase, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_phrases
FROM (SELECT unnest([lower(terms[i] || ' ' || terms[i + 1]) FOR i IN range(1, len(terms))]) AS phrase
      FROM (SELECT regexp_extract_all(processed_description, '[A-Za-z]+') AS terms
            FROM clean_descriptions JOIN toxicity_scores USING (txn_id) WHERE toxicity >= 0.5))
GROUP BY phrase
QUALIFY occurrences >= 0.005 * total_phrases
