-- uses: feature_values
WITH latest AS (
    SELECT * FROM feature_values WHERE year_month = (SELECT max(year_month) FROM feature_values)
), applying AS (
    SELECT sender_id, receiver_id, leaf_value
    FROM (SELECT leaf_id, leaf_value, len(conditions) AS tests, unnest(conditions) AS test FROM model_leaves)
    JOIN latest ON feature = test.feature
    WHERE (x < test.threshold) = test.below
    GROUP BY sender_id, receiver_id, leaf_id, leaf_value, tests
    HAVING count(*) = tests
), totals AS (
    SELECT sender_id, receiver_id, coalesce(sum(leaf_value), 0)
               + (SELECT coalesce(sum(leaf_value), 0) FROM model_leaves WHERE len(conditions) = 0) AS logit
    FROM (SELECT DISTINCT sender_id, receiver_id FROM latest) LEFT JOIN applying USING (sender_id, receiver_id)
    GROUP BY sender_id, receiver_id
)
SELECT sender_id, receiver_id, 1 / (1 + exp(logit)) AS probability_non_abuse, 1 / (1 + exp(-logit)) AS probability_abuse
FROM totals
