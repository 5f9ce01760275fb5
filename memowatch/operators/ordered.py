"""Skew-tolerant running aggregates, top-N rows and exact quantiles per group.

A plain window sorts an entire group in one task. Here, a hot key's rows are range-partitioned into
slices that are windowed separately, then each slice is merged with the aggregate of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from memowatch.functions.fragments import aggregate, double_literal, interpolate
from memowatch.operators.skew import HotKeys
from memowatch.session import checkpoint

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, min or max of a SQL expression over the preceding rows or the whole group."""

    function: str
    value: str
    whole_group: bool = False

    @property
    def sql(self) -> str:
        return f"{self.function}({self.value})"

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return expr(self.sql).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, within_slice: Column, across_slices: Column) -> Column:
        if self.whole_group:
            return coalesce(across_slices, within_slice)
        if self.function == "sum":
            return coalesce(within_slice, lit(0)) + coalesce(across_slices, lit(0))
        return (least if self.function == "min" else greatest)(
            within_slice, across_slices
        )


SortOrder = Sequence[Column | str]
AggregateSpecs = Mapping[str, RunningAggregate]


def before(function: str, expression: str) -> RunningAggregate:
    """Define an aggregate over the preceding rows. If there are none, a sum is 0 and a min or max is null."""
    return RunningAggregate(function, expression)


def group_aggregate(function: str, expression: str) -> RunningAggregate:
    return RunningAggregate(function, expression, whole_group=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    totals: AggregateSpecs,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the ``totals`` aggregates, partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    If ``hot_keys`` is not given, detecting them takes an extra pass over ``rows``.
    """
    hot_keys = HotKeys.find(rows, keys) if hot_keys is None else hot_keys
    unskewed = with_running_in_groups(hot_keys.other_rows(rows), keys, order, totals)
    if not hot_keys:
        return unskewed
    sliced = with_range_slices(hot_keys.hot_rows(rows), keys, order)
    return unskewed.unionByName(
        with_running_in_slices(sliced, keys, order, totals, slices=[SLICE_COLUMN]).drop(
            SLICE_COLUMN
        )
    )


def with_running_in_groups(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, totals: AggregateSpecs
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: spec.merge(spec.over(window), lit(None))
            for name, spec in totals.items()
        }
    )


def with_range_slices(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a slice ID that is non-decreasing along ``order`` within each group.

    Range partitions stay balanced even if all rows share a timestamp. The first checkpoint avoids
    recomputing ``rows`` to sample the range boundaries, and the second keeps the IDs stable.
    """
    partitioned = checkpoint(rows).repartitionByRange(*keys, *order)
    return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    totals: AggregateSpecs,
    *,
    slices: Sequence[str],
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for materialised rows in bounded slices ordered by ``slices``."""
    slice_window = Window.partitionBy(*keys, *slices).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*slices)
    slice_totals = aggregate(
        rows, [*keys, *slices], {name: spec.sql for name, spec in totals.items()}
    )
    cross_slice_totals = slice_totals.withColumns(
        {
            name: replace(spec, value=name).over(group_window)
            for name, spec in totals.items()
        }
    )
    return rows.join(cross_slice_totals, [*keys, *slices]).withColumns(
        {
            name: spec.merge(spec.over(slice_window), col(name))
            for name, spec in totals.items()
        }
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every task before the shuffle, so no single task receives all rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= n
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group; ``quantiles`` maps output names to (column, probability).

    Values are pre-aggregated into a histogram before the shuffle, and cumulative counts locate the two
    ranks around each quantile, so no task has to hold all of a group's values.
    """
    structs_sql = ", ".join(
        f"struct({index} AS quantile, {double_literal(probability)} AS share, double({column}) AS value)"
        for index, (column, probability) in enumerate(quantiles.values())
    )
    unpivoted = rows.selectExpr(*keys, f"inline(array({structs_sql}))")
    histogram = checkpoint(unpivoted.groupBy(*unpivoted.columns).count())
    count_specs = {
        "smaller": before("sum", "count"),
        "size": group_aggregate("sum", "count"),
    }
    ranked = with_running_aggregates(
        histogram, [*keys, "quantile"], ["value"], count_specs
    )
    interpolated = (
        ranked.withColumn("rank", expr("share * (size - 1)"))
        .where("smaller <= ceil(rank) AND floor(rank) < smaller + count")
        .groupBy(*keys, "quantile")
        .agg(expr(interpolate("min(value)", "max(value)", "max(rank)")).alias("value"))
    )
    pivot_exprs = {
        name: f"max(IF(quantile = {index}, value, NULL))"
        for index, name in enumerate(quantiles)
    }
    return aggregate(interpolated, keys, pivot_exprs)
