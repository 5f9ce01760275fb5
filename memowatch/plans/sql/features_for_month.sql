-- uses: scaled_relationship_months, feature_values
SELECT * FROM scaled_relationship_months JOIN (
    SELECT sender_id, receiver_id, year_month, list(x ORDER BY feature) AS copied_features FROM feature_values
    WHERE back <= 3 AND year_month = 202401 GROUP BY ALL
) USING (sender_id, receiver_id, year_month)
