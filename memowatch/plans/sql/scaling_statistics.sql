-- uses: emotion_rates
SELECT feature, min(x) AS min_value, max(x) AS max_value, count(*) AS fitted_rows, max(x) - min(x) < 1e-12 AS is_constant
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (sender_id, receiver_id, year_month, joy_max))::DOUBLE
               FROM emotion_rates WHERE year_month < (SELECT max(year_month) FROM emotion_rates))
      ON COLUMNS(*) INTO NAME feature VALUE x)
GROUP BY feature
