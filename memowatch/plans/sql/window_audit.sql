-- uses: prepare_payments
WITH windows AS (
    SELECT request, max(year_month) AS scored,
           (date_trunc('month', max(tx_date)) - to_months(lag))::DATE AS window_start,
           (date_trunc('month', max(tx_date)) + INTERVAL 1 MONTH)::DATE AS window_end
    FROM (VALUES ('long', NULL, NULL, 2), ('short', NULL, NULL, 0), ('month_only', 11, NULL, 2),
                 ('year_only', NULL, 2023, 2), ('explicit', 1, 2024, 3)) r(request, score_month, score_year, lag)
    JOIN prepare_payments
      ON coalesce(month(tx_date) = score_month, true) AND coalesce(year(tx_date) = score_year, true)
    GROUP BY request, lag
)
SELECT request, scored AS year_month, window_start, window_end,
       (SELECT count(*) FROM prepare_payments WHERE tx_date < window_start) AS payments_before,
       (SELECT count(*) FROM prepare_payments WHERE tx_date >= window_start AND tx_date < window_end) AS payments_inside,
       (SELECT count(*) FROM prepare_payments WHERE tx_date >= window_end) AS payments_after,
       (SELECT count(DISTINCT (sender_id, receiver_id)) FROM prepare_payments)
           - (SELECT count(DISTINCT (sender_id, receiver_id)) FROM prepare_payments WHERE year_month = scored)
           AS pairs_unscored
FROM windows
