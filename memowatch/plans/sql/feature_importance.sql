-- uses: feature_values, model_scores, verdicts
SELECT feature, avg(ln(1 + exp(if(label = 1, -logit, logit)))) AS baseline_loss,
       avg(ln(1 + exp(if(label = 1, -changed, changed)))) AS loss_without, loss_without - baseline_loss AS importance
FROM (SELECT feature, label, logit, logit + weight * (avg(x) OVER (PARTITION BY feature) - x) AS changed
      FROM model_scores
      JOIN verdicts USING (sender_id, receiver_id, year_month)
      JOIN feature_values USING (sender_id, receiver_id, year_month)
      JOIN model_weights USING (model_name, feature)
      WHERE model_name = 'long' AND is_latest)
GROUP BY feature
