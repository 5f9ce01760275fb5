-- uses: scaled_relationship_months
-- One row per pair-month and feature: its own, the replies, and up to three earlier months.
WITH own AS (
    UNPIVOT (SELECT *, year_month // 100 * 12 + year_month % 100 AS month_no FROM scaled_relationship_months)
    ON COLUMNS(* EXCLUDE (sender_id, receiver_id, year_month, month_no)) INTO NAME feature VALUE x
), wanted AS (
    SELECT *, unnest([0, 1, 2, 3]) AS back FROM own
    WHERE regexp_matches(feature, '_(percentile|sum)$')
       OR feature IN ('joy_max', 'amount_mean', 'length_transaction_median', 'longest_word_median', 'date',
                      'day_between_max_min')
)
SELECT sender_id, receiver_id, year_month, feature, x, NULL AS back FROM own
UNION ALL
SELECT w.sender_id, w.receiver_id, w.year_month, if(back = 0, 'recip_', 'month_min' || back || '_') || w.feature,
       coalesce(o.x, 0), back
FROM wanted w LEFT JOIN own o
  ON o.feature = w.feature AND o.month_no = w.month_no - back
 AND o.sender_id = if(back = 0, w.receiver_id, w.sender_id) AND o.receiver_id = if(back = 0, w.sender_id, w.receiver_id)
