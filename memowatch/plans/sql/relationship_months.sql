-- uses: enrich_payments
SELECT sender_id, receiver_id, year_month,
       quantile_cont(COLUMNS('^(toxicity|severe_toxicity|obscene|identity_attack|insult|threat|sexual_explicit)$'), 0.75)
           AS '\1_percentile',
       sum(COLUMNS('^(anger|fear|love|neutral|sadness|surprise)$'))::BIGINT AS '\1_sum',
       max(joy) AS joy_max, max(neg) AS neg_max,
       min(length_transaction) AS length_transaction_min, max(length_transaction) AS length_transaction_max,
       median(length_transaction) AS length_transaction_median,
       min(longest_word) AS longest_word_min, max(longest_word) AS longest_word_max,
       median(longest_word) AS longest_word_median,
       min(number_words) AS number_words_min, max(number_words) AS number_words_max,
       median(number_words) AS number_words_median,
       min(words_prop_length) AS words_prop_length_min, max(words_prop_length) AS words_prop_length_max,
       median(words_prop_length) AS words_prop_length_median,
       avg(COLUMNS('^(amount|.*case|punctuation_found|all_punctuation_or_number|number_contains|compound)$')) AS '\1_mean',
       count(*) AS num_trans_sum, count(DISTINCT tx_day) AS date, max(same_day) AS max_trans_in_day,
       (max(tx_day) - min(tx_day))::INT AS day_between_max_min
FROM (SELECT *, tx_date::DATE AS tx_day, count(*) OVER (PARTITION BY sender_id, receiver_id, tx_date::DATE) AS same_day
      FROM enrich_payments)
GROUP BY sender_id, receiver_id, year_month
