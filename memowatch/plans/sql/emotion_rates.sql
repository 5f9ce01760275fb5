-- uses: relationship_months
SELECT * REPLACE (anger_sum / num_trans_sum AS anger_sum, fear_sum / num_trans_sum AS fear_sum,
                  love_sum / num_trans_sum AS love_sum, neutral_sum / num_trans_sum AS neutral_sum,
                  sadness_sum / num_trans_sum AS sadness_sum, surprise_sum / num_trans_sum AS surprise_sum,
                  joy_max / num_trans_sum AS joy_max)
FROM relationship_months
