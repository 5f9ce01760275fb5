"""Tests that a pair with a long history but no skewed month is split across tasks. Uses synthetic payments."""

from collections.abc import Callable
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from memowatch.operators.relationships import PairMonths
from memowatch.plans import casework, evaluation, features, history, learning, scoring
from tests.support import (
    SMALL,
    SqlReference,
    to_arrow_table,
    assert_tables_equal,
    make_input_folder,
    make_payment,
)

TASK_ROWS = 300
JOBS = [
    scoring.abuse_scores_past_month,
    scoring.abuse_scores_short,
    history.backfill_monthly_scores,
    evaluation.calibrate_scores,
    evaluation.calibrated_scores,
    casework.case_transcripts,
    evaluation.classifier_metrics,
    features.emotion_rates,
    evaluation.feature_drift,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Create an input folder with the small sample plus 2,400 payments for one pair across 48 earlier months."""
    dates = product(range(2015, 2023), range(1, 13, 2), [*range(1, 26)] * 2)
    history_rows = [
        make_payment(txn_id, "wages", 1, 2, "{}-{:02}-{:02}".format(*ymd))
        for txn_id, ymd in enumerate(dates)
    ]
    payments = pa.concat_tables(
        [
            pq.read_table(f"{SMALL}/payments.parquet"),
            to_arrow_table("payments", history_rows),
        ]
    )
    return make_input_folder(tmp_path_factory.mktemp("long-history"), payments=payments)


@pytest.fixture(scope="module")
def expected(folder) -> SqlReference:
    return SqlReference(folder)


@pytest.fixture
def largest_task(monkeypatch, configure) -> Callable[[], int]:
    """Lower the per-task row limit, and return a callable that reports the most payments aggregated by any task."""
    configure({"spark.memowatch.maxTaskRows": TASK_ROWS})
    original_features = PairMonths.features
    captured_dfs = []

    def features_spy(pair_months):
        captured_dfs.append(original_features(pair_months))
        return captured_dfs[-1]

    def get_max_task_rows() -> int:
        partition_size_dfs = (
            df.groupBy(spark_partition_id()).sum("num_trans_sum") for df in captured_dfs
        )
        return max(
            size for sizes_df in partition_size_dfs for _, size in sizes_df.collect()
        )

    monkeypatch.setattr(PairMonths, "features", features_spy)
    return get_max_task_rows


def test_cutoffs_count_every_pair_with_bounded_task_size(
    spark, folder, expected, largest_task
):
    pair_counts_df = (
        history.approx_score_cutoffs(spark, folder)
        .select("year_month", "pairs")
        .distinct()
    )
    pair_counts_sql = (
        "SELECT year_month, count(*) AS pairs FROM backfill_monthly_scores GROUP BY ALL"
    )
    assert_tables_equal(
        pair_counts_df, expected.query(pair_counts_sql, "backfill_monthly_scores")
    )
    assert largest_task() < 2 * TASK_ROWS


def test_cross_validation_covers_every_labeled_pair_month_with_bounded_task_size(
    spark, folder, expected, largest_task
):
    scored_df = learning.cross_validate_classifier(spark, folder, folds=2).drop(
        "fold", "probability_abuse"
    )
    join_keys = "sender_id, receiver_id, year_month"
    labeled_sql = f"SELECT {join_keys}, label FROM relationship_months JOIN verdicts USING ({join_keys})"
    assert_tables_equal(
        scored_df, expected.query(labeled_sql, "relationship_months", "verdicts")
    )
    assert largest_task() < 2 * TASK_ROWS


def test_evasive_pairs_match_baseline_scores_with_bounded_task_size(
    spark, folder, expected, largest_task
):
    evasive_rows = casework.evasive_relationships(spark, folder).collect()
    baseline_by_pair = {
        (row["sender_id"], row["receiver_id"]): row
        for row in expected["abuse_scores_long"].to_pylist()
    }
    expected_scores = [
        baseline_by_pair[row.sender_id, row.receiver_id]["probability_abuse"]
        for row in evasive_rows
    ]
    assert evasive_rows and [
        row.probability_abuse for row in evasive_rows
    ] == pytest.approx(expected_scores, abs=1e-9)
    assert largest_task() < 2 * TASK_ROWS
