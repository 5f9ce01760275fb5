"""Test reports on small synthetic inputs against hand-calculated results."""

from datetime import datetime
from math import log

import pytest

from memowatch.columns import MONTHLY_FEATURES
from memowatch.models.classifiers import LogisticModel
from memowatch.operators import evaluation
from memowatch.plans import behaviour
from memowatch.session import create_local_dataframe
from tests.support import make_input_folder, make_payment

LABELLED_SCORES_SCHEMA = "probability_abuse double, label int"
INSULT = "you worthless idiot"


def test_risk_propagation_on_three_node_path_graph(spark, tmp_path):
    edges = [(1, 2), (2, 1), (3, 2), (4, 4), (5, 6)]
    reviews = [
        (1, 2, 1, 202401, 1, datetime(2024, 2, 1)),
        (2, 5, 6, 202401, 0, datetime(2024, 2, 1)),
    ]
    payments = [
        make_payment(i, "", *edge, "2024-01-09") for i, edge in enumerate(edges)
    ]
    result_df = behaviour.risk_propagation(
        spark, make_input_folder(tmp_path, payments=payments, case_reviews=reviews)
    )
    # Each iteration maps the middle account's score m to 0.15 + 0.85 (1 - m), scaling its offset from 1 / 1.85 by -0.85.
    middle_score = 1 / 1.85 + 0.85**10 * (1 - 1 / 1.85)
    leaf_score = pytest.approx((1 - middle_score) / 2)
    expected_rows = [
        (1, 1, False, leaf_score),
        (2, 2, True, pytest.approx(middle_score)),
        (3, 1, False, leaf_score),
    ]
    expected_rows += [(5, 1, False, 0), (6, 1, False, 0)]
    assert sorted(map(tuple, result_df.collect())) == expected_rows


def test_calibration_pools_non_monotonic_bins(spark):
    rows = [
        (0.005, 0),
        (0.101, 1),
        (0.205, 1),
        (0.206, 0),
        (0.207, 0),
        (0.995, 1),
        (1.0, 1),
    ]
    mapping = evaluation.calibration(
        create_local_dataframe(spark, rows, LABELLED_SCORES_SCHEMA)
    )
    # Adjacent bins with positive rates of 1/1 and 1/3 are pooled to 2/4.
    assert sorted(map(tuple, mapping.collect())) == [
        (0, 1, 0, 0),
        (10, 1, 1, 0.5),
        (20, 3, 1, 0.5),
        (99, 2, 2, 1),
    ]


def test_threshold_sweep_counts_pairs_at_or_above_threshold(spark):
    rows = [(0.9, 1), (0.7, None), (0.5, 0), (0.25, 1)]
    result_df = evaluation.sweep_thresholds(
        create_local_dataframe(spark, rows, LABELLED_SCORES_SCHEMA)
    )
    sweep = {row[0]: row[1:] for row in result_df.collect()}
    assert sorted(sweep) == list(range(100))
    assert sweep[25] == (4, 2, 1, 0, 2 / 3, 1)
    assert sweep[26] == sweep[50] == (3, 1, 1, 1, 0.5, 0.5)
    assert sweep[51] == (2, 1, 0, 1, 1, 0.5)
    assert sweep[91] == (0, 0, 0, 2, None, 0)


def test_feature_importance_is_loss_increase_from_mean_ablation(spark):
    examples = create_local_dataframe(
        spark, [(1, 0, 1), (0, 1, 0)], "telling double, misleading double, label int"
    )
    model = LogisticModel(
        {"telling": 2 * log(9), "misleading": 2 * log(3)}, -3 * log(3)
    )
    # The odds of the true label are 3 in both rows; 9 with "misleading" ablated; 1/3 with "telling" ablated.
    baseline = log(4 / 3)
    ablated_losses = {"misleading": log(10 / 9), "telling": log(4)}
    actual = {
        row.feature: row[1:]
        for row in evaluation.compute_feature_importance(examples, model).collect()
    }
    assert actual == {
        name: pytest.approx((baseline, loss, loss - baseline))
        for name, loss in ablated_losses.items()
    }


def test_drift_compares_consecutive_months_only(spark):
    rows = [(202312, 0.0), (202312, 0.05), (202401, 0.95), (202401, 1.0), (202403, 0.5)]
    constant_cols = [
        f"0.3D AS {name}" for name in MONTHLY_FEATURES if name != "amount_mean"
    ]
    result_df = evaluation.compute_feature_drift(
        create_local_dataframe(
            spark, rows, "year_month int, amount_mean double"
        ).selectExpr("*", *constant_cols)
    )
    # The first and last bins swap proportions of 3/12 and 1/12.
    expected_psi = dict.fromkeys(MONTHLY_FEATURES, 0) | {
        "amount_mean": 2 * (2 / 12) * log(3)
    }
    expected_rows = [
        (name, 202401, 2, 2, pytest.approx(expected_psi[name]))
        for name in sorted(expected_psi)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected_rows


def test_non_hostile_or_inactive_month_ends_hostile_spell(spark, tmp_path):
    memos = [
        (INSULT, "2023-07"),
        ("rent", "2023-08"),
        (INSULT, "2023-12"),
        (INSULT, "2024-01"),
        (INSULT, "2024-01"),
    ]
    payments = [
        make_payment(i, text, 1, 2, f"{month}-09")
        for i, (text, month) in enumerate(memos)
    ]
    result_df = behaviour.hostile_spells(
        spark, make_input_folder(tmp_path, payments=payments + payments[:1])
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 2, 202307, 202307, 1, 1, None),
        (1, 2, 202312, 202401, 2, 3, 4),
    ]


def test_reply_payment_ends_unanswered_streak(spark, tmp_path):
    senders = [1, 1, 2, 1, 1, 2, 1]
    payments = [
        make_payment(day, "", sender, 3 - sender, f"2024-01-0{day}")
        for day, sender in enumerate(senders, 1)
    ]
    payments.append(make_payment(9, "", 1, 1, "2024-01-02"))
    result_df = behaviour.unanswered_streaks(
        spark, make_input_folder(tmp_path, payments=payments)
    )
    expected_rows = [
        (1, 2, 5, 3, 2, datetime(2024, 1, 1), 1),
        (2, 1, 2, 2, 1, datetime(2024, 1, 3), 0),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected_rows
