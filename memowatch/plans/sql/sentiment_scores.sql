-- uses: distinct_payments
WITH words AS (
    SELECT txn_id, tx_description, generate_subscripts(raw, 1) AS place,
           regexp_replace(unnest(raw), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM (SELECT *, regexp_extract_all(tx_description, '[^\t-\r\x1c-\x20\x85\pZ]+') AS raw FROM distinct_payments)
), looked_up AS (
    SELECT *, if(kind = 'word', valence, 0) AS base, if(kind = 'booster', valence, 0) AS boost
    FROM (SELECT *, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token FROM words)
    LEFT JOIN valence_lexicon USING (token)
), valued AS (
    SELECT txn_id, place, min(if(token = 'but', place, NULL)) OVER (PARTITION BY txn_id) AS but_place,
           (base + sign(base) * (
                if(regexp_matches(tx_description, '[a-z]') AND NOT regexp_matches(word, '[a-z]'), 0.733, 0)
                + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w))
           * pow(-0.74, count(*) FILTER (kind = 'negator') OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS v
    FROM looked_up
    WINDOW w AS (PARTITION BY txn_id ORDER BY place)
), totals AS (
    SELECT txn_id, 0.292::DOUBLE * least(4, len(regexp_extract_all(tx_description, '!'))) AS e,
           coalesce(sum(v ORDER BY place), 0) AS plain_sum, plain_sum + sign(plain_sum) * e AS s,
           sum(if(v > 0, v + 1, 0) ORDER BY place) AS plain_p, sum(if(v < 0, 1 - v, 0) ORDER BY place) AS plain_n,
           plain_p + if(plain_p > plain_n, e, 0) AS p, plain_n + if(plain_n > plain_p, e, 0) AS n,
           count(*) FILTER (v = 0) AS u
    FROM distinct_payments LEFT JOIN valued USING (txn_id)
    GROUP BY txn_id, tx_description
)
SELECT txn_id, if(n = 0, 0, n / (p + n + u)) AS neg, if(u = 0, 0, u / (p + n + u)) AS neu,
       if(p = 0, 0, p / (p + n + u)) AS pos, s / sqrt(s * s + 15) AS compound
FROM totals
