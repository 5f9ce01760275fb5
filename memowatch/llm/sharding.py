"""Stratified sharding: split documents into shards that each match the corpus's source distribution.

Rows are randomly ordered by a seeded hash and ranked within their source. Sorting all rows by rank divided
by source size interleaves the sources proportionally, so any contiguous range has the overall distribution,
and that order is split into equal parts. Ranks are computed on row ids, in slices of bounded
size; the columns that the caller keeps are shuffled only once, to join them to their shard assignments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from memowatch.errors import MemowatchError
from memowatch.llm.tables import materialize, uniform
from memowatch.operators.ordered import (
    before,
    group_aggregate,
    with_running_aggregates,
    with_running_in_slices,
)
from memowatch.session import max_group_rows
from memowatch.sources.storage import Output

MIN_SLICES = 1024


def assign_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns of every row, with its zero-based ``shard`` and gapless, zero-based ``slot`` in it.

    Shard row counts differ by at most one. A null source is its own stratum. Duplicate rows are
    randomized independently, so they do not cluster. Assignments depend on ``seed`` and on the
    ids, texts and sources, not on the order or partitioning of the input.
    """
    if shards < 1:
        raise MemowatchError("there must be at least one shard")
    indexed = documents.select(
        struct(*keep).alias("row"),
        monotonically_increasing_id().alias("row_no"),
        xxhash64(lit(seed), "source").alias("stratum"),
        xxhash64(lit(seed), "source", "doc_id", "text").alias("content"),
    )
    indexed = materialize(indexed, "rows-to-shard")
    total = max(indexed.count(), 1)
    slices = max(MIN_SLICES, total // max_group_rows(documents.sparkSession) + 1)
    positions = _interleave_sources(_with_random_fraction(indexed.drop("row")), slices)
    assignments = positions.withColumn(
        "shard", expr(f"position * {shards} DIV {total}")
    ).selectExpr(
        "row_no",
        "int(shard)",
        f"position - (shard * {total} + {shards - 1}) DIV {shards} AS slot",
    )
    row_struct = col("row").dropFields("shard", "slot").alias("row")
    return (
        indexed.select("row_no", row_struct)
        .join(assignments, "row_no")
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, output: Output) -> DataFrame:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    return output.write(
        sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        ),
        ["shard"],
    )


def _with_random_fraction(df: DataFrame) -> DataFrame:
    """Add a seeded random ``fraction`` to each row."""
    numbered = with_running_aggregates(
        df, ["content"], ["row_no"], {"copy": before("sum", "1")}
    )
    return numbered.select(
        "row_no", "stratum", "content", uniform("content", "copy").alias("fraction")
    )


def _interleave_sources(df: DataFrame, slices: int) -> DataFrame:
    """Compute each row's global ``position``, ordered by fractional rank.

    Each source gets its own random offset; otherwise all single-row sources would cluster in the middle.
    """
    fractional_rank = (col("position") + uniform("stratum")) / col("rows")
    ranked = _rank_within_strata(df, slices).withColumn("fraction", fractional_rank)
    return _rank_within_strata(
        ranked.withColumn("stratum", lit(0)).select(df.columns), slices
    )


def _rank_within_strata(df: DataFrame, slices: int) -> DataFrame:
    """Rank the rows of each stratum by ``fraction``, which is uniformly distributed and so gives balanced slices."""
    sliced = materialize(
        df.withColumn("slice", floor(col("fraction") * slices)), "shard-order"
    )
    aggregates = {"position": before("sum", "1"), "rows": group_aggregate("sum", "1")}
    return with_running_in_slices(
        sliced,
        ["stratum"],
        ["fraction", "content", "row_no"],
        aggregates,
        slices=["slice"],
    )
