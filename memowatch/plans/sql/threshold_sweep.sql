-- uses: model_scores, verdicts
SELECT threshold_percent, count(*) FILTER (alert) AS alerts, count(*) FILTER (alert AND label = 1) AS true_positives,
       count(*) FILTER (alert AND label = 0) AS false_positives,
       count(*) FILTER (NOT alert AND label = 1) AS false_negatives,
       avg(label) FILTER (alert) AS precision, avg(alert::INT) FILTER (label = 1) AS recall
FROM (SELECT *, probability_abuse >= threshold_percent / 100 AS alert
      FROM (SELECT label, probability_abuse, unnest(range(100))::INT AS threshold_percent
            FROM model_scores LEFT JOIN verdicts USING (sender_id, receiver_id, year_month)
            WHERE model_name = 'long' AND is_latest))
GROUP BY threshold_percent
