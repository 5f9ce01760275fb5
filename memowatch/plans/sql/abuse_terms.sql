-- uses: prepare_payments, clean_descriptions, verdicts
WITH cases AS (
    SELECT label, regexp_extract_all(string_agg(processed_description, ' '), '[A-Za-z]+') AS terms,
           count(*) FILTER (label = 1) OVER () AS confirmed, count(*) FILTER (label = 0) OVER () AS cleared
    FROM prepare_payments JOIN verdicts USING (sender_id, receiver_id, year_month) JOIN clean_descriptions USING (txn_id)
    GROUP BY sender_id, receiver_id, year_month, label
)
SELECT term, count(*) FILTER (label = 1) AS confirmed_cases, count(*) FILTER (label = 0) AS cleared_cases,
       ln((confirmed_cases + 0.5) / (confirmed - confirmed_cases + 0.5))
           - ln((cleared_cases + 0.5) / (cleared - cleared_cases + 0.5)) AS log_odds,
       weight AS toxicity_weight
FROM (SELECT *, unnest(list_distinct([lower(t) FOR t IN terms])) AS term FROM cases)
LEFT JOIN token_weights ON token = term AND class_name = 'toxicity'
GROUP BY term, confirmed, cleared, weight
