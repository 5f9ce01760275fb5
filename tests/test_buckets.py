"""Tests for the pair-month table bucketed by account pair."""

import pytest

from memowatch import Tables
from memowatch.cli import discover_jobs
from memowatch.plans import features
from memowatch.plans.shared import build_features_for_request
from tests.support import assert_tables_equal, get_physical_plan


@pytest.fixture(scope="module")
def tables(spark, folder, expected, tmp_path_factory) -> Tables:
    """Write the bucketed table, then drop the catalog entries to simulate a new session."""
    output = str(tmp_path_factory.mktemp("bucketed") / "it's here")
    assert_tables_equal(
        features.relationship_months(spark, folder, output, buckets=3),
        expected["relationship_months"],
    )
    for table in spark.catalog.listTables(pattern="memowatch_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return Tables(spark, folder, pair_months=output)


@pytest.mark.parametrize(
    "name", ["primary_aggressors", "emotion_rates", "scaled_relationship_months"]
)
def test_jobs_on_bucketed_table_match_reference_without_shuffle(
    spark, tables, expected, name
):
    result = discover_jobs()[name](spark, tables)
    assert "Exchange" not in get_physical_plan(result)
    assert_tables_equal(result, expected[name])
