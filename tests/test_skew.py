"""Tests that the code paths for hot keys and for tables too large to broadcast match the default results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from memowatch import Tables
from memowatch.cli import discover_jobs
from memowatch.operators.graph import connected_components
from memowatch.operators.ordered import (
    SLICE_COLUMN,
    before,
    compute_exact_quantiles,
    with_range_slices,
    group_aggregate,
    with_running_aggregates,
)
from memowatch.operators.relationships import pair_months
from memowatch.operators.signals import enrich
from memowatch.operators.skew import HotKeys, join_salted, join_skewed
from memowatch.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS_KEY,
    create_local_dataframe,
)
from tests.odd_rows import load_sample_with_edge_cases, add_hot_keys
from tests.support import (
    SqlReference,
    assert_tables_equal,
    make_input_folder,
    get_physical_plan,
)

LOW_LIMITS_CONF = {
    MAX_GROUP_ROWS_KEY: 8,
    MAX_BROADCAST_ROWS: 6,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> tuple[str, SqlReference]:
    tables = load_sample_with_edge_cases()
    tables["payments"] = add_hot_keys(tables["payments"])
    path = make_input_folder(tmp_path_factory.mktemp("skewed"), **tables)
    return path, SqlReference(path)


@pytest.fixture
def lopsided(spark):
    """Return skewed rows and their DataFrame, with key 0 as the hot key and duplicate values."""
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, position // 5 + 1]), position, rng.randrange(60))
        for position in range(400)
    ]
    return rows, create_local_dataframe(spark, rows, "key int, place int, value int")


def test_running_aggregates_carry_across_slices(configure, lopsided):
    configure(LOW_LIMITS_CONF)
    rows, df = lopsided
    aggregates = {name: before(name, "value") for name in ("sum", "min", "max")} | {
        "whole": group_aggregate("sum", "value")
    }
    result = with_running_aggregates(df, ["key"], [desc("place")], aggregates).collect()
    assert len(result) == len(rows)
    for row in result:
        preceding = [
            value
            for key, position, value in rows
            if key == row.key and position > row.place
        ]
        assert (row.sum, row.min, row.max) == (
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )
        assert row.whole == sum(value for key, _, value in rows if key == row.key)


def test_detects_all_hot_keys_when_too_many_to_broadcast(spark, configure):
    configure(LOW_LIMITS_CONF)
    df = spark.range(205).selectExpr("id DIV 10 AS key")
    hot_keys = HotKeys.find(df, ["key"])
    assert (hot_keys.hot_rows(df).count(), hot_keys.other_rows(df).count()) == (200, 5)
    assert "Broadcast" not in get_physical_plan(hot_keys.hot_rows(df))


def test_hot_key_is_split_into_balanced_slices(configure, lopsided):
    configure(LOW_LIMITS_CONF)
    _, df = lopsided
    hot_df = HotKeys.find(df, ["key"]).hot_rows(df)
    slice_sizes = dict(
        with_range_slices(hot_df, ["key"], ["place"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert len(slice_sizes) == 8
    assert max(slice_sizes.values()) < 2 * min(slice_sizes.values())


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_exact_quantiles_match_numpy(configure, lopsided, limits):
    configure(limits)
    rows, df = lopsided
    quantiles = {"lowest": 0.0, "median": 0.5, "upper": 0.75, "highest": 1.0}
    result = compute_exact_quantiles(
        df, ["key"], {name: ("value", q) for name, q in quantiles.items()}
    ).collect()
    assert len(result) == len({key for key, _, _ in rows})
    for row in result:
        values = [value for key, _, value in rows if key == row.key]
        assert list(row[1:]) == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_matches_plain_join(spark, configure, lopsided, how):
    configure(LOW_LIMITS_CONF)
    _, df = lopsided
    lookup_df = create_local_dataframe(
        spark, [(key, f"name {key}") for key in range(0, 80, 2)], "key int, name string"
    )
    assert_tables_equal(
        join_skewed(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    configure, lopsided
):
    configure(LOW_LIMITS_CONF)
    _, left_df = lopsided
    right_df = left_df.where("place % 7 = 0").toDF("key", "other_place", "other_value")
    joined_df = join_salted(left_df, right_df, ["key"])
    assert_tables_equal(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_over_byte_limit_is_not_broadcast(spark, configure):
    configure({MAX_BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = create_local_dataframe(spark, [(1,), (2,)], "key int")
    lookup_df = create_local_dataframe(
        spark, [(1, "x" * 2000), (2, None)], "key int, name string"
    )
    assert "Broadcast" not in get_physical_plan(join_skewed(df, lookup_df, ["key"]))
    assert "Broadcast" in get_physical_plan(
        join_skewed(df, lookup_df.where("key = 2"), ["key"])
    )


def test_connected_components_handles_long_paths_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": False, MAX_GROUP_ROWS_KEY: 10}
    )
    edges = [(node, node + 1) for node in range(299) if node % 100 != 99]
    result = connected_components(
        create_local_dataframe(spark, edges, "a long, b long").repartition(8)
    ).collect()
    assert sorted(row.node for row in result) == list(range(300))
    assert (
        len({(row.node // 100, row.component) for row in result})
        == len({row.component for row in result})
        == 3
    )


def test_pair_months_shuffles_payments_once(spark, folder, models):
    plan = get_physical_plan(pair_months(Tables(spark, folder).deliveries, models))
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "sender_id" in line
    ]
    assert len(shuffles) == 1
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    ["text_features", "sentiment_scores", "relationship_history", "reply_latency"],
)
def test_jobs_without_text_cleaning_use_no_python_udfs(spark, folder, name):
    assert "Python" not in get_physical_plan(discover_jobs()[name](spark, folder))


def test_non_text_jobs_prune_description_column(spark, folder):
    assert "tx_description" not in get_physical_plan(
        discover_jobs()["unanswered_streaks"](spark, folder)
    )


def test_enrich_deduplicates_without_sorting(spark, folder, models):
    assert "Sort" not in get_physical_plan(
        enrich(Tables(spark, folder).deliveries, models)
    )
