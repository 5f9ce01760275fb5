"""Tests that jobs reusing the stored output of an upstream job do not need the raw payments."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from memowatch import Output, Tables
from memowatch.cli import discover_jobs
from memowatch.errors import MemowatchError
from memowatch.operators.evaluation import with_calibrated_probability
from memowatch.plans import evaluation, features, scoring, text
from memowatch.session import create_local_dataframe
from tests.odd_rows import load_sample_with_edge_cases
from tests.support import to_arrow_table, assert_tables_equal, make_input_folder

CALIBRATION_SCHEMA = "score_bin int, calibrated_probability double"


@pytest.fixture(scope="module")
def stored(tmp_path_factory) -> dict[str, str]:
    return {
        option: str(tmp_path_factory.mktemp("stored"))
        for option in ("enriched", "pair_months")
    }


@pytest.fixture(scope="module")
def no_payments(spark, stored, tmp_path_factory) -> str:
    """Build the stored tables, then truncate the source payments table and return the input folder."""
    folder = make_input_folder(
        tmp_path_factory.mktemp("bare"), **load_sample_with_edge_cases()
    )
    text.enrich_payments(spark, folder, stored["enriched"])
    features.relationship_months(spark, folder, stored["pair_months"])
    pq.write_table(to_arrow_table("payments", []), Path(folder) / "payments.parquet")
    return folder


@pytest.mark.parametrize(
    ("option", "name"),
    [
        ("enriched", "monthly_signal_report"),
        ("enriched", "abuse_scores_long"),
        ("pair_months", "scaling_statistics"),
        ("pair_months", "calibrate_scores"),
    ],
)
def test_job_reads_stored_table_instead_of_payments(
    spark, expected, no_payments, stored, option, name
):
    assert_tables_equal(
        discover_jobs()[name](
            spark, Tables(spark, no_payments, **{option: stored[option]})
        ),
        expected[name],
    )


@pytest.mark.parametrize("option", ["enriched", "pair_months"])
def test_rejects_missing_stored_table_or_origin_mismatch(
    spark, folder, no_payments, stored, option
):
    for message, tables in {
        "nothing has been written": Tables(spark, no_payments, **{option: folder}),
        "made with the folder": Tables(spark, folder, **{option: stored[option]}),
        "made with the text": Tables(
            spark, no_payments, emotion_checkpoint="emotion", **{option: stored[option]}
        ),
    }.items():
        with pytest.raises(MemowatchError, match=message):
            scoring.abuse_scores_short(spark, tables)


def test_scores_stored_features_with_another_model(
    spark, folder, expected, no_payments, tmp_path
):
    features.features_long(spark, folder, str(tmp_path))
    scores_df = scoring.score_stored_features(
        spark, no_payments, features=str(tmp_path)
    )
    assert_tables_equal(scores_df, expected["score_stored_features"])


def test_stored_calibration_is_applied_as_step_function(
    spark, no_payments, stored, tmp_path
):
    Output(spark, tmp_path).write(
        create_local_dataframe(spark, [(20, 0.1), (50, 0.8)], CALIBRATION_SCHEMA)
    )
    tables = Tables(spark, no_payments, pair_months=stored["pair_months"])
    rows = evaluation.calibrated_scores(spark, tables, str(tmp_path)).collect()
    steps = {(row.probability_abuse >= 0.5, row.calibrated_probability) for row in rows}
    assert steps == {(False, 0.1), (True, 0.8)}


def test_calibrated_probability_is_null_when_calibration_is_empty(spark):
    scores_df = create_local_dataframe(spark, [(1.0,)], "probability_abuse double")
    assert with_calibrated_probability(
        scores_df, create_local_dataframe(spark, [], CALIBRATION_SCHEMA)
    ).collect() == [(1.0, None)]
