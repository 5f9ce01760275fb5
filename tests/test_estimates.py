"""Tests that compare sketch estimates and samples with exact results."""

import math
import random
from collections import Counter

import pytest

from memowatch.operators.casework import draw_audit_sample, estimate_score_cutoffs
from memowatch.operators.contact import estimate_distinct_senders
from memowatch.plans import behaviour, casework, features, history
from memowatch.session import create_local_dataframe


def is_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    values, last_index = sorted(values), len(values) - 1
    low = math.floor((quantile - rank_error) * last_index)
    high = min(math.ceil((quantile + rank_error) * last_index), last_index)
    return values[low] - 1e-9 <= estimate <= values[high] + 1e-9


def test_approx_pair_month_quantiles_are_within_rank_error(spark, folder, expected):
    quantiles = {
        "length_transaction": 0.5,
        "longest_word": 0.5,
        "toxicity": 0.75,
        "threat": 0.75,
    }
    agg_exprs = ", ".join(f"list({name}) AS {name}" for name in quantiles)
    query = f"SELECT sender_id, receiver_id, year_month, {agg_exprs} FROM enrich_payments GROUP BY ALL"
    groups = expected.query(query, "enrich_payments")
    exact = {tuple(row.values())[:3]: row for row in groups.to_pylist()}
    rows = features.approx_relationship_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.num_trans_sum == len(exact[row[:3]]["threat"])
        for estimate, (name, quantile) in zip(row[4:], quantiles.items(), strict=True):
            assert is_within_rank_error(estimate, exact[row[:3]][name], quantile, 0.01)


def test_approx_distinct_senders_on_sample_data(spark, folder, expected):
    exact = expected.query(
        """SELECT m.receiver_id, m.year_month, count(*) FILTER (p.month_no = m.month_no),
                  count(DISTINCT sender_id) FILTER (p.month_no = m.month_no), count(DISTINCT sender_id)
           FROM (SELECT DISTINCT receiver_id, year_month, month_no FROM scored_payments) m JOIN scored_payments p
             ON p.receiver_id = m.receiver_id AND p.month_no BETWEEN m.month_no - 2 AND m.month_no
           GROUP BY ALL ORDER BY ALL""",
        "scored_payments",
    )
    estimates = sorted(behaviour.approx_distinct_senders(spark, folder).collect())
    for row, exact_row in zip(estimates, exact.to_pylist(), strict=True):
        assert row[:3] == tuple(exact_row.values())[:3]
        assert row[3:] == pytest.approx(tuple(exact_row.values())[3:], rel=0.05, abs=2)


def test_approx_distinct_senders_at_high_cardinality(spark):
    month_expr = "element_at(array(202311, 202312, 202402), int(id div 100000) + 1) AS year_month"
    payments = spark.range(300_000).selectExpr(
        "id AS txn_id", "id % 150000 AS sender_id", "0 AS receiver_id", month_expr
    )
    rows = estimate_distinct_senders(payments).orderBy("year_month").collect()
    assert [row.senders for row in rows] == pytest.approx([100_000] * 3, rel=0.05)
    assert [row.senders_3_months for row in rows] == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.05
    )


def test_approx_score_cutoffs_on_sample_data(spark, folder, expected):
    scores = expected["backfill_monthly_scores"].to_pylist()
    rows = history.approx_score_cutoffs(spark, folder).collect()
    months = sorted({row["year_month"] for row in scores})
    assert sorted(row[:2] for row in rows) == [
        (month, top_per_mille) for month in months for top_per_mille in (1, 10, 100)
    ]
    for row in rows:
        month_scores = [
            score["probability_abuse"]
            for score in scores
            if score["year_month"] == row.year_month
        ]
        assert row.pairs == len(month_scores)
        assert is_within_rank_error(
            row.cutoff, month_scores, 1 - row.top_per_mille / 1000, 0.0005
        )


def test_approx_score_cutoffs_on_large_input(spark):
    permuted_score_expr = "pmod(id * 7919, 400000) / 400000 AS probability_abuse"
    scores = spark.range(400_000).selectExpr(
        "202401 AS year_month", permuted_score_expr
    )
    for row in estimate_score_cutoffs(scores).collect():
        assert row.cutoff == pytest.approx(1 - row.top_per_mille / 1000, abs=0.0005)


def test_audit_sample_has_exact_band_sizes_and_weights(spark, folder, expected):
    ranking = expected["abuse_scores_long"].to_pylist()
    scores = {
        (row["sender_id"], row["receiver_id"]): row["probability_abuse"]
        for row in ranking
    }
    band_sizes = Counter(min(int(10 * score), 9) for score in scores.values())
    sample = casework.review_audit_sample(spark, folder).collect()
    assert Counter(row.band for row in sample) == {
        band: min(size, 20) for band, size in band_sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(scores))
    for row in sample:
        assert (row.probability_abuse, row.band_pairs) == (
            pytest.approx(scores[row[:2]]),
            band_sizes[row.band],
        )


def test_audit_sample_is_deterministic_per_seed_and_uniform_over_ids(spark):
    rows = [(sender_id, 0, 1.0) for sender_id in range(2000)]

    def sample_sender_ids(seed: int) -> set[int]:
        random.shuffle(rows)
        scores = create_local_dataframe(
            spark, rows, "sender_id int, receiver_id int, probability_abuse double"
        )
        return {
            row.sender_id
            for row in draw_audit_sample(scores, per_band=400, seed=seed)
            .where("band = 9")
            .collect()
        }

    assert sample_sender_ids(1) == sample_sender_ids(1) != sample_sender_ids(2)
    assert all(
        70 < count < 130
        for count in Counter(
            sender_id // 500 for sender_id in sample_sender_ids(1)
        ).values()
    )
