-- uses: backfill_monthly_scores, verdicts
-- An isotonic fit is the largest, over starts at or before a bin, of the smallest mean of a range that reaches it.
WITH bins AS (
    SELECT least(floor(100 * probability_abuse), 99)::INT AS score_bin, count(*) AS reviewed,
           count(*) FILTER (label = 1) AS confirmed
    FROM backfill_monthly_scores JOIN verdicts USING (sender_id, receiver_id, year_month) GROUP BY 1
), ranges AS (
    SELECT a.score_bin AS low, b.score_bin AS high, sum(b.confirmed) OVER w / sum(b.reviewed) OVER w AS share
    FROM bins a JOIN bins b ON b.score_bin >= a.score_bin
    WINDOW w AS (PARTITION BY a.score_bin ORDER BY b.score_bin)
)
SELECT score_bin, reviewed, confirmed, max(lowest) AS calibrated_probability
FROM (SELECT bins.*, low, min(share) AS lowest FROM bins JOIN ranges ON score_bin BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL
