-- uses: feature_values
WITH months AS (
    SELECT feature, year_month, year_month // 100 * 12 + year_month % 100 AS month_no, count(*) AS pairs,
           histogram(least(floor(10 * x + 0.000001), 9)::INT) AS bins
    FROM feature_values WHERE back IS NULL GROUP BY ALL
), shares AS (
    SELECT *, [(coalesce(bins[b::INT], 0) + 1) / (pairs + 10) FOR b IN range(10)] AS s FROM months
)
SELECT p.feature, p.year_month, p.pairs, q.pairs AS previous_pairs,
       list_sum([(p.s[b] - q.s[b]) * ln(p.s[b] / q.s[b]) FOR b IN range(1, 11)]) AS stability_index
FROM shares p JOIN shares q ON q.feature = p.feature AND q.month_no = p.month_no - 1
