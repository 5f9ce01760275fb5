"""Size checks and hot-key handling that keep a skewed biller, pair or file from overloading a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from memowatch.session import (
    checkpoint,
    max_broadcast_bytes,
    max_broadcast_rows,
    max_group_rows,
    max_task_rows,
)

BYTES_PER_FIELD = 8


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether ``table`` is within the broadcast row and byte limits. Nested columns must have a fixed size."""
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes_sql = " + ".join(
        [f"{BYTES_PER_FIELD * len(table.columns)}L", *length_exprs]
    )
    row_count, size_bytes = table.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).collect()[0]
    return row_count <= max_broadcast_rows(
        table.sparkSession
    ) and size_bytes <= max_broadcast_bytes(table.sparkSession)


def collect_if_small(table: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``table`` as an Arrow table, or return None if it exceeds ``limit`` rows or is too large to broadcast."""
    arrow_table = table.limit(limit + 1).toArrow()
    return (
        arrow_table
        if arrow_table.num_rows <= limit
        and arrow_table.nbytes <= max_broadcast_bytes(table.sparkSession)
        else None
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast the lookup side of a join if it is within the broadcast limits.

    A larger table is checkpointed instead. It then reaches the join through a plain shuffle, which
    is the plan shape that adaptive query execution needs to split skewed partitions.
    """
    return broadcast(table) if is_broadcastable(table) else checkpoint(table)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``. No key may be hot.

    By default, Spark uses at most the session's number of shuffle partitions and coalesces them by compressed
    size, which is only a fraction of the memory that downstream hash tables and sorts need.
    """
    max_rows = max_task_rows(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if row_count <= max_rows:
        return df.repartition(*keys)
    return df.repartition(
        parallelism * math.ceil(row_count / (parallelism * max_rows)), *keys
    )


def join_repartitioned(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Join on ``keys`` with enough partitions to sort up to about ``row_count`` rows per side. No key may be hot.

    Both sides are repartitioned; otherwise Spark may reshuffle one to match the other's lower partition count.
    """
    if row_count > max_task_rows(df.sparkSession):
        df, table = (
            repartition_by_row_count(side, keys, row_count) for side in (df, table)
        )
    return df.join(table, list(keys), how)


@dataclass(frozen=True)
class HotKeys:
    """The keys whose groups are too large for one task. Falsy if there are none.

    Hot and non-hot keys take different code paths, but both are exact, so results do not depend on the split.
    """

    keys: list[str]
    values: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key. Reads only the key columns, which must not be null.

        The result includes every hot key, and is broadcast only if it is within the broadcast limits.
        """
        hot_counts_df = (
            df.groupBy(*keys)
            .count()
            .where(f"count > {max_group_rows(df.sparkSession)}")
        )
        hot_keys_df = checkpoint(hot_counts_df.select(*keys))
        return cls(
            list(keys),
            None if hot_keys_df.isEmpty() else broadcast_if_small(hot_keys_df),
        )

    def __bool__(self) -> bool:
        return self.values is not None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.join(self.values, self.keys, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        return df.join(self.values, self.keys, "left_anti") if self else df


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    to_fit: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with a few rows per key.

    A small table is broadcast. Otherwise only its rows for the hot keys are broadcast, and the other keys
    use a shuffle join. Both inputs are read more than once, so they should be scans or checkpoints.
    With ``to_fit``, the shuffle's partition count scales with ``df``, at the cost of an extra count.
    """
    keys = list(keys)
    if is_broadcastable(table):
        return df.join(broadcast(table), keys, how)
    hot_keys = HotKeys.find(df, keys)
    joined_df = join_repartitioned(
        hot_keys.other_rows(df), table, keys, how, df.count() if to_fit else 0
    )
    if not hot_keys:
        return joined_df
    return joined_df.unionByName(
        hot_keys.hot_rows(df).join(
            broadcast_if_small(hot_keys.hot_rows(table)), keys, how
        )
    )


def join_salted(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting for keys that are hot on either or both sides. Both inputs are read twice.

    Each side's rows for a hot key are salted into buckets that fit in a task and replicated to every
    bucket of the other side, so each matching pair of rows is still joined exactly once.
    """
    keys, max_rows = list(keys), max_group_rows(left.sparkSession)
    all_keys_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    bucket_counts_df = all_keys_df.groupBy(*keys).agg(
        expr(f"ceil(count_if(is_left) / {max_rows}) AS left_parts"),
        expr(f"ceil(count_if(NOT is_left) / {max_rows}) AS right_parts"),
    )
    hot_keys_df = checkpoint(
        bucket_counts_df.where("left_parts > 1 OR right_parts > 1")
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys)
    bucket_lookup_df = broadcast_if_small(hot_keys_df)

    def with_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(bucket_lookup_df, keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), greatest({side}_parts, 1)) AS {side}_salt",
            f"explode(sequence(0, greatest({other_side}_parts, 1) - 1)) AS {other_side}_salt",
        )

    salt_columns = ["left_salt", "right_salt"]
    return (
        with_salt(left, "left", "right")
        .join(with_salt(right, "right", "left"), keys + salt_columns)
        .drop(*salt_columns)
    )


def filter_new_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose key is not in ``existing_df``. Reads ``incoming_df`` more than once.

    A plain anti join shuffles all existing rows. For a small batch, the incoming keys are broadcast
    first to prefilter the existing rows with a semi join.
    """
    keys = list(keys)
    if is_broadcastable(incoming_df.select(keys)):
        existing_df = existing_df.join(
            broadcast(incoming_df.select(keys)), keys, "left_semi"
        )
    return incoming_df.join(existing_df, keys, "left_anti")
