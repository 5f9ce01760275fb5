"""Data skipping for looking up a few keys in a large Parquet table without a full scan.

The table is written sorted by key, with small pages. Parquet stores min/max statistics for every row group and
page, and Spark skips those that a pushed-down predicate excludes. The lookup keys are converted into such a
predicate: a bounded number of ranges that exclude the widest gaps between keys. A batch of mostly new receipt
numbers therefore reads one page for each old one it contains, regardless of the size of the history.

Keys such as accounts, text values and random receipt numbers are scattered across the table and need one range each.
Once the table is large enough to benefit, these ranges are split across several scans over disjoint key intervals.
"""

import os
from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from memowatch.operators.skew import collect_if_small

PAGE_ROWS = 2048
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": PAGE_ROWS}
# Each scan's predicate must stay small enough to compile, and every extra scan rereads the Parquet footers.
MOST_RANGES, MOST_SCANS = 128, 16
# Below this many pages per range, extra scans skip too little data to be worthwhile.
FEWEST_PAGES_PER_RANGE = 8
# Keys are aggregated by prefix before collecting, using the longest prefix that yields at most this many groups.
MOST_CELLS = 50_000
NUMERIC_PREFIX_EXPRS = [f"shiftright(key, {bits})" for bits in (10, 24, 38, 52)]
STRING_PREFIX_EXPRS = [f"left(key, {length})" for length in (64, 12, 6, 1)]
SEARCH_KEY_TYPES = dict.fromkeys(["tinyint", "smallint", "int", "bigint"], "bigint") | {
    "string": "binary"
}

KeyRange = tuple[int, int] | tuple[bytes, bytes]


def prune_by_key_ranges(
    stored_df: DataFrame, lookup_df: DataFrame, column: str | None
) -> DataFrame:
    """Filter ``stored_df`` to key ranges that cover the values of ``column`` in ``lookup_df``.

    The result may include non-matching rows within those ranges. Only integer and string columns are
    pruned; for any other column all rows are returned.
    """
    key_types = {
        SEARCH_KEY_TYPES.get(dict(df.dtypes).get(column))
        for df in (stored_df, lookup_df)
    }
    if len(key_types) > 1 or None in key_types:
        return stored_df
    ranges = compute_covering_ranges(
        lookup_df.select(col(column).cast(key_types.pop()).alias("key")), MOST_SCANS
    )
    if len(
        ranges
    ) > MOST_RANGES and stored_df.count() < FEWEST_PAGES_PER_RANGE * PAGE_ROWS * len(
        ranges
    ):
        ranges = _merge_ranges(ranges, MOST_RANGES)
    predicates = [
        _build_range_predicate(column, scan_ranges)
        for scan_ranges in batched(ranges, MOST_RANGES)
    ]
    return reduce(DataFrame.union, map(stored_df.where, predicates or ["false"]))


def compute_covering_ranges(keys_df: DataFrame, max_scans: int = 1) -> list[KeyRange]:
    """Return sorted inclusive ranges covering each non-null integer or binary ``key``, up to ``MOST_RANGES`` per scan."""
    for prefix_expr in (
        STRING_PREFIX_EXPRS
        if keys_df.dtypes == [("key", "binary")]
        else NUMERIC_PREFIX_EXPRS
    ):
        bounds_df = (
            keys_df.dropna()
            .groupBy(expr(prefix_expr))
            .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        )
        if (
            bounds := collect_if_small(bounds_df.select("low", "high"), MOST_CELLS)
        ) is not None:
            ranges = sorted(
                zip(bounds["low"].to_pylist(), bounds["high"].to_pylist(), strict=True)
            )
            return _merge_ranges(ranges, max_scans * MOST_RANGES)
    return [tuple(keys_df.agg(F.min("key"), F.max("key")).first())]


def _merge_ranges(ranges: list[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge down to at most ``max_ranges`` ranges, keeping the widest gaps.

    Collapse to a single range if the keys are so evenly distributed that little data could be skipped.
    """
    if len(ranges) <= max_ranges:
        return ranges
    positions = _keys_to_ints([bound for bounds in ranges for bound in bounds])
    gaps = {i: positions[2 * i] - positions[2 * i - 1] for i in range(1, len(ranges))}
    split_indices = sorted(sorted(gaps, key=gaps.get)[1 - max_ranges :])
    if 2 * sum(map(gaps.get, split_indices)) < positions[-1] - positions[0]:
        split_indices = []
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(ranges)])
    ]


def _keys_to_ints(sorted_keys: list) -> list[int]:
    """Map sorted keys to integers in the same order. Binary keys use the 16 bytes after their common prefix."""
    if isinstance(sorted_keys[0], int):
        return sorted_keys
    prefix_len = len(os.path.commonprefix([sorted_keys[0], sorted_keys[-1]]))
    return [
        int.from_bytes(key[prefix_len : prefix_len + 16].ljust(16, b"\0"))
        for key in sorted_keys
    ]


def _build_range_predicate(column: str, ranges: Sequence[KeyRange]) -> str:
    """Build a SQL predicate structured as a binary search, so each scanned row needs few comparisons."""
    if len(ranges) == 1:
        return f"{column} >= {_to_sql_literal(ranges[0][0])} AND {column} <= {_to_sql_literal(ranges[0][1])}"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = _to_sql_literal(upper[0][0])
    return f"({column} < {pivot} AND {_build_range_predicate(column, lower)} OR {column} >= {pivot} AND {_build_range_predicate(column, upper)})"


def _to_sql_literal(key: int | bytes) -> str:
    return f"{key}L" if isinstance(key, int) else f"string(X'{key.hex()}')"
