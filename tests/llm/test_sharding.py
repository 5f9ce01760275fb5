import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from memowatch import Output
from memowatch.llm import jobs
from memowatch.llm.sharding import assign_shards, write_shards
from memowatch.llm.tables import uniform
from tests.llm.corpus import LOW_LIMITS_CONF, make_documents_df, uses_python_udf
from tests.support import assert_tables_equal, get_physical_plan


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_job_assigns_every_row_exactly_once(spark, corpus, documents):
    result = jobs.document_shards(spark, corpus)
    rows = result.collect()
    contents = [(row[0], (row[1] or "").encode()) for row in documents]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )
    assert (
        Counter(
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        )
        == expected
    )
    assert_balanced_and_contiguous(rows, 8)
    assert not uses_python_udf(result) and "text:" not in get_physical_plan(result)


def test_shards_are_stratified_by_source_and_independent_of_input_order(
    spark, configure, tmp_path
):
    rows = [
        (n, f"text {n}", None, ["a", "a", "a", "b", None][n % 5]) for n in range(1000)
    ]
    rows += [(0, "text 0", None, "a")] * 500 + [
        (n, "rare", None, "rare") for n in range(7)
    ]
    sharded_df = assign_shards(
        make_documents_df(spark, rows, clashing="shard position row_no"), shards=7
    )
    sharded_rows = sharded_df.collect()
    assert_balanced_and_contiguous(sharded_rows, 7)
    source_counts = Counter(row[3] for row in rows)
    shard_source_counts = Counter((row.shard, row.source) for row in sharded_rows)
    assert all(
        abs(shard_source_counts[shard, source] - n / 7) <= 2
        for shard in range(7)
        for source, n in source_counts.items()
    )
    assert (
        min(Counter(row.shard for row in sharded_rows if row.text == "text 0").values())
        > 40
    )

    output = Output(spark, tmp_path)
    write_shards(sharded_df, output)
    files = sorted(tmp_path.glob("edition=1/shard=3/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(rows) // 7 + 1))

    configure(LOW_LIMITS_CONF)
    assert_tables_equal(
        assign_shards(
            make_documents_df(spark, rows[::-1], clashing="shard position row_no"), 7
        ),
        output.read(),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_rows_than_shards_leaves_some_shards_empty(spark, count):
    assert_balanced_and_contiguous(
        assign_shards(
            make_documents_df(spark, [(n, "x") for n in range(count)]), 8
        ).collect(),
        8,
    )


def test_shard_assignment_matches_global_sort_by_fractional_rank(spark):
    documents = make_documents_df(
        spark,
        [(n, f"text {n}", None, ["a", "a", "b", None][n % 7 % 4]) for n in range(200)],
    )
    shuffle_key = uniform(
        xxhash64(lit(5), "source", "doc_id", "text"), lit(0).cast("long")
    )
    shuffled_rows = sorted(
        documents.select(
            shuffle_key, uniform(xxhash64(lit(5), "source")), "source", "doc_id"
        ).collect()
    )
    source_counts = Counter(row.source for row in shuffled_rows)
    next_rank = Counter()
    fractional_ranks = {}
    for _, offset, source, doc_id in shuffled_rows:
        fractional_ranks[doc_id] = (next_rank[source] + offset) / source_counts[source]
        next_rank[source] += 1
    sharded_rows = (
        assign_shards(documents, 7, seed=5, keep=["doc_id"])
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in sharded_rows] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )
    assert_balanced_and_contiguous(sharded_rows, 7)
