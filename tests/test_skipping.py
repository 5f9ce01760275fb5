"""Tests for data skipping: looking up a batch's keys must scan little data and never miss a stored key."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from memowatch import Output
from memowatch.session import create_local_dataframe
from memowatch.sources import skipping, storage
from memowatch.sources.skipping import compute_covering_ranges, prune_by_key_ranges
from memowatch.sources.storage import BatchTable
from memowatch.streaming.intake import PreparedPayments
from tests.support import get_physical_plan


def get_bytes_read(spark) -> int:
    """Return the total bytes read from files by all threads of the local session."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_bytes_read_for_small_batch_stay_flat_as_history_grows(
    spark, configure, tmp_path
):
    # Vectored reads would bypass the file system's counters.
    configure({"parquet.hadoop.vectored.io.enabled": False})

    def measure_lookup_bytes(table: BatchTable, history_size: int) -> int:
        existing_ids = [7 * 11, 7 * (history_size // 2)]
        new_ids = [7 * 12 + 1, *range(7 * history_size, 7 * history_size + 200)]
        batch_df = create_local_dataframe(
            spark,
            [(txn_id, 202401) for txn_id in existing_ids + new_ids],
            "txn_id bigint, year_month int",
        )
        bytes_before = get_bytes_read(spark)
        assert (
            sorted(
                row.txn_id
                for row in table.unseen(batch_df, ["txn_id"], before=1).collect()
            )
            == new_ids
        )
        return get_bytes_read(spark) - bytes_before

    bytes_read = []
    for history_size in (200_000, 2_000_000):
        table = PreparedPayments(Output(spark, tmp_path / str(history_size))).prepared
        unsorted_id_expr = f"7 * (id * 7919 % {history_size}) AS txn_id"
        table.write(
            0,
            spark.range(history_size, numPartitions=4).selectExpr(
                unsorted_id_expr, "202401 AS year_month"
            ),
        )
        bytes_read.append(measure_lookup_bytes(table, history_size))
    table.sorted_by = None
    assert bytes_read[1] < 1.5 * bytes_read[0] and 10 * bytes_read[
        1
    ] < measure_lookup_bytes(table, history_size), bytes_read


@pytest.mark.parametrize(
    "key", ["xxhash64(id)", "md5(string(id))"], ids=["numbers", "texts"]
)
def test_bytes_read_for_hashed_keys_stay_flat_as_history_grows(
    spark, configure, monkeypatch, tmp_path, key
):
    configure({"parquet.hadoop.vectored.io.enabled": False})
    monkeypatch.setattr(skipping, "MOST_RANGES", 8)

    def make_keys(start: int, end: int) -> DataFrame:
        return spark.range(start, end).selectExpr(f"{key} AS id")

    def measure_lookup_bytes(table: BatchTable, history_size: int) -> int:
        bytes_before = get_bytes_read(spark)
        unseen_df = table.unseen(
            make_keys(history_size - 12, history_size + 12), ["id"], before=1
        )
        assert sorted(unseen_df.collect()) == sorted(
            make_keys(history_size, history_size + 12).collect()
        )
        return get_bytes_read(spark) - bytes_before

    bytes_read = []
    for history_size in (400_000, 4_000_000):
        table = BatchTable(Output(spark, tmp_path / str(history_size)), sorted_by="id")
        stored_df = table.write(
            0, make_keys(0, history_size).repartitionByRange(4, "id")
        )
        bytes_read.append(measure_lookup_bytes(table, history_size))
    assert (
        get_physical_plan(prune_by_key_ranges(stored_df, make_keys(0, 24), "id")).count(
            "FileScan"
        )
        == 3
    )
    monkeypatch.setattr(skipping, "FEWEST_PAGES_PER_RANGE", 1000)
    assert (
        get_physical_plan(prune_by_key_ranges(stored_df, make_keys(0, 24), "id")).count(
            "FileScan"
        )
        == 1
    )
    assert bytes_read[1] < 1.5 * bytes_read[0] and 3 * bytes_read[
        1
    ] < measure_lookup_bytes(table, history_size), bytes_read


def test_compacted_files_have_disjoint_key_ranges(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(storage, "BATCHES_PER_FOLD", 2)
    table = BatchTable(Output(spark, tmp_path), sorted_by="id")
    for batch_id in range(2):
        table.append_new(batch_id, spark.range(batch_id, 2000, 2), ["id"])
    files = sorted(Path(table.batches()[1].removeprefix("file:")).glob("*.parquet"))
    assert len(files) > 1
    assert [
        row.id for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(2000))


@pytest.mark.parametrize("most_cells", [2, 1000])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_pruning_retains_all_lookup_keys(
    spark, monkeypatch, tmp_path, kind, most_cells
):
    monkeypatch.setattr(skipping, "MOST_RANGES", 5)
    monkeypatch.setattr(skipping, "MOST_CELLS", most_cells)
    rng = random.Random(1)
    numeric_keys = [
        -(2**63),
        2**63 - 1,
        *(rng.randint(-(3**n), 3**n) for n in range(38)),
    ]
    string_keys = [
        "",
        "é" * 70,
        *("".join(rng.choices("a'\\é😀Ａ\0", k=n)) for n in range(38)),
    ]
    keys = [
        (key,) for key in [None, *(numeric_keys if kind == "bigint" else string_keys)]
    ]
    stored_df = Output(spark, tmp_path).write(
        create_local_dataframe(spark, keys, f"id {kind}").repartitionByRange(6, "id")
    )
    result = prune_by_key_ranges(
        stored_df, create_local_dataframe(spark, keys[:25], f"id {kind}"), "id"
    ).collect()
    assert set(keys[1:25]) <= set(map(tuple, result))


@pytest.mark.parametrize("most_scans", [2, 20])
def test_multiple_scans_return_each_stored_row_once(
    spark, monkeypatch, tmp_path, most_scans
):
    for name, value in {
        "MOST_RANGES": 3,
        "MOST_SCANS": most_scans,
        "FEWEST_PAGES_PER_RANGE": 0,
    }.items():
        monkeypatch.setattr(skipping, name, value)
    keys = [None, -(2**63), 2**63 - 1, *((-3) ** n for n in range(38))]
    stored_df = Output(spark, tmp_path).write(
        create_local_dataframe(spark, enumerate(keys * 2), "row_no int, id bigint")
    )
    result = prune_by_key_ranges(
        stored_df,
        create_local_dataframe(spark, [(key,) for key in keys[:25] * 2], "id bigint"),
        "id",
    ).collect()
    assert sorted(row.id for row in result if row.id in keys[:25]) == sorted(
        keys[1:25] * 2
    )


def test_covering_ranges_split_at_widest_gaps_unless_keys_are_uniform(
    spark, monkeypatch
):
    monkeypatch.setattr(skipping, "MOST_RANGES", 3)
    clustered_df = create_local_dataframe(
        spark, [(5,), (9,), (5000,), (10**6,), (10**9,), (10**9 + 9000,)], "key bigint"
    )
    assert compute_covering_ranges(clustered_df) == [
        (5, 5000),
        (10**6, 10**6),
        (10**9, 10**9 + 9000),
    ]
    assert compute_covering_ranges(
        spark.range(0, 10**6 + 1, 10**4).toDF("key")
    ) == [(0, 10**6)]


def test_pruning_is_noop_for_unsupported_or_mismatched_key_types(spark):
    string_keys_df = create_local_dataframe(spark, [("007",), ("8",)], "id string")
    int_keys_df = create_local_dataframe(spark, [(7,)], "id int")
    assert prune_by_key_ranges(string_keys_df, int_keys_df, "id") is string_keys_df
    assert prune_by_key_ranges(string_keys_df, string_keys_df.limit(0), "id").isEmpty()
