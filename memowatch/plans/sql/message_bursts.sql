-- uses: scored_payments, clean_descriptions
WITH marked AS (
    SELECT *, tx_date > lag(tx_date) OVER (PARTITION BY sender_id, receiver_id ORDER BY tx_date, txn_id)
                  + INTERVAL 30 MINUTE AS opens
    FROM scored_payments JOIN clean_descriptions USING (txn_id)
), bursts AS (
    SELECT sender_id, receiver_id, min(tx_date) AS started_at, max(tx_date) AS ended_at, count(*) AS payments,
           string_agg(processed_description, ' ' ORDER BY tx_date, txn_id) AS joined_text, max(toxicity) AS max_toxicity
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender_id, receiver_id ORDER BY tx_date, txn_id) AS burst
          FROM marked)
    GROUP BY sender_id, receiver_id, burst
    HAVING count(*) > 1
), rescored AS (
    SELECT sender_id, receiver_id, started_at, 1 / (1 + exp(-coalesce(sum(weight), 0))) AS joined_toxicity
    FROM (SELECT sender_id, receiver_id, started_at,
                 lower(unnest(list_append(regexp_extract_all(joined_text, '[A-Za-z]+'), '<bias>'))) AS token
          FROM bursts)
    LEFT JOIN (FROM token_weights WHERE class_name = 'toxicity') USING (token)
    GROUP BY ALL
)
SELECT b.* EXCLUDE (max_toxicity), joined_toxicity, max_toxicity
FROM bursts b JOIN rescored USING (sender_id, receiver_id, started_at)
