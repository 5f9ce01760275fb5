-- uses: feature_values, score_stored_features
WITH latest AS (
    SELECT * FROM feature_values WHERE year_month = (SELECT max(year_month) FROM feature_values)
), applying AS (
    SELECT sender_id, receiver_id, leaf_id
    FROM (SELECT leaf_id, len(conditions) AS tests, unnest(conditions) AS test FROM model_leaves)
    JOIN latest ON feature = test.feature
    WHERE (x < test.threshold) = test.below
    GROUP BY sender_id, receiver_id, leaf_id, tests
    HAVING count(*) = tests
    UNION ALL
    SELECT sender_id, receiver_id, leaf_id FROM score_stored_features JOIN model_leaves ON len(conditions) = 0
), steps AS (
    SELECT *, avg(leaf_value) OVER (PARTITION BY tree_no, conditions[:passed]) AS mean_value
    FROM (SELECT *, unnest(generate_series(0, len(conditions))) AS passed FROM applying JOIN model_leaves USING (leaf_id))
), credits AS (
    SELECT *, conditions[passed].feature AS feature,
           expectation - lag(expectation) OVER (PARTITION BY sender_id, receiver_id, leaf_id ORDER BY passed) AS credit,
           sum(if(passed = 0, expectation, 0)) OVER (PARTITION BY sender_id, receiver_id) AS base
    FROM (SELECT *, if(passed = len(conditions), leaf_value, mean_value) AS expectation FROM steps)
)
SELECT sender_id, receiver_id, feature, min(x) AS feature_value, sum(credit) AS contribution, min(base) AS base,
       min(probability_abuse) AS probability_abuse
FROM credits JOIN latest USING (sender_id, receiver_id, feature) JOIN score_stored_features USING (sender_id, receiver_id)
GROUP BY sender_id, receiver_id, feature
