"""Aggregate payments into one feature row per sender, receiver and month."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from memowatch.columns import (
    DAY_FEATURES,
    MONTHLY_STATISTICS,
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
)
from memowatch.functions.fragments import aggregate, quantile_of_sorted
from memowatch.models.text_models import TextModels
from memowatch.operators.ordered import compute_exact_quantiles
from memowatch.operators.signals import SignalFamily, SignalExtractor, with_signals
from memowatch.operators.skew import HotKeys, collect_if_small, repartition_by_row_count
from memowatch.session import (
    checkpoint,
    run_concurrently,
    max_broadcast_rows,
    max_group_rows,
)

Statistics = Mapping[str, Sequence[str]]

QUANTILE_LEVELS = {"median": 0.5, "percentile": 0.75}


class PairMonths:
    """Builds pair-month :meth:`features` from usable deliveries.

    An initial scan of the key columns populates ``months``, detects hot keys and counts rows to
    choose the number of partitions. ``extra`` lists additional columns to average.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        models: TextModels,
        compat: bool = False,
        extra: Sequence[str] = (),
    ):
        input_df = deliveries.select(
            "txn_id", *PAIR_MONTH_KEYS, "tx_day", "amount", *extra, "tx_description"
        )
        self._statistics = MONTHLY_STATISTICS | dict.fromkeys(extra, ["mean"])
        self._census, self._reading = run_concurrently(
            input_df.sparkSession,
            lambda: _profile_keys(input_df),
            lambda: SignalExtractor(input_df, models, compat=compat),
        )
        self.months = sorted(self._census.months)

    def features(self) -> DataFrame:
        """Compute the unscaled features for each pair-month.

        Non-skewed keys need a single shuffle: the narrow input rows are partitioned by pair-month,
        and deduplication, text scoring and aggregation all reuse that partitioning. Partitioning by
        pair alone is unsafe because a pair can be arbitrarily large without any one month being hot.
        Rows with hot keys are scored in partitions of the same size, but also distributed by ``txn_id``.
        """
        extractor, (_, row_count, hot_keys, hot_row_count) = self._reading, self._census
        regular_df = extractor.measured(
            hot_keys.other_rows(extractor.rows), PAIR_MONTH_KEYS, row_count
        )
        skewed_df = (
            extractor.measured(
                hot_keys.hot_rows(extractor.rows),
                [*PAIR_MONTH_KEYS, "txn_id"],
                hot_row_count,
            )
            if hot_keys
            else None
        )
        return _aggregate_with_skew_handling(regular_df, skewed_df, self._statistics)


def pair_months(
    deliveries: DataFrame, models: TextModels, compat: bool = False
) -> DataFrame:
    """Compute the 39 unscaled features for each pair-month from usable deliveries."""
    return PairMonths(deliveries, models, compat).features()


class _KeyProfile(NamedTuple):
    months: set[int]
    rows: int
    hot: HotKeys
    hot_rows: int


def _profile_keys(deliveries: DataFrame) -> _KeyProfile:
    spark = deliveries.sparkSession
    hot_key_exprs = [
        f"IF(count > {max_group_rows(spark)}, {name}, NULL) AS {name}"
        for name in PAIR_KEYS
    ]
    group_sizes = (
        deliveries.groupBy(*PAIR_MONTH_KEYS)
        .count()
        .selectExpr(*hot_key_exprs, "year_month", "count")
    )
    counts = collect_if_small(
        aggregate(group_sizes, PAIR_MONTH_KEYS, {"count": "sum(count)"}),
        max_broadcast_rows(spark),
    )
    if counts is None:
        counts = deliveries.groupBy("year_month").count().toArrow()
        hot_keys = HotKeys.find(deliveries, PAIR_MONTH_KEYS)
        hot_row_count = hot_keys.hot_rows(deliveries).count() if hot_keys else 0
    else:
        keys = counts.select(PAIR_MONTH_KEYS).drop_null()
        keys_df = (
            broadcast(
                spark.createDataFrame(keys, group_sizes.select(*PAIR_MONTH_KEYS).schema)
            )
            if len(keys)
            else None
        )
        hot_keys = HotKeys(PAIR_MONTH_KEYS, keys_df)
        hot_row_count = sum(counts.drop_null()["count"].to_pylist())
    return _KeyProfile(
        set(counts["year_month"].to_pylist()),
        sum(counts["count"].to_pylist()),
        hot_keys,
        hot_row_count,
    )


def summarise(
    payments: DataFrame,
    statistics: Statistics = MONTHLY_STATISTICS,
    unique: bool = False,
) -> DataFrame:
    """Compute ``statistics`` and the day features per pair-month from payments that already have signal columns.

    Supported statistics are ``sum``, ``mean``, ``min``, ``max``, ``median`` and ``percentile`` (the 75th);
    the last two are exact. Rows are deduplicated unless ``unique`` indicates that they are already distinct.
    """
    signals = [name for name in statistics if name != "num_trans"]
    input_df = payments.selectExpr(
        "txn_id", *PAIR_MONTH_KEYS, "date(tx_date) AS tx_day", *signals
    )
    _, row_count, hot_keys, _ = _profile_keys(input_df)

    def deduplicate(df: DataFrame) -> DataFrame:
        return df if unique else df.distinct()

    regular_df = deduplicate(
        repartition_by_row_count(
            hot_keys.other_rows(input_df), PAIR_MONTH_KEYS, row_count
        )
    )
    return _aggregate_with_skew_handling(
        regular_df,
        deduplicate(hot_keys.hot_rows(input_df)) if hot_keys else None,
        statistics,
    )


def compute_approx_quantiles(
    deliveries: DataFrame, models: TextModels, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the main medians and percentiles with mergeable sketches, in one pass regardless of group size."""
    texts = deliveries.select("txn_id", *PAIR_MONTH_KEYS, "tx_description")
    statistics = {
        name: MONTHLY_STATISTICS[name]
        for name in ["length_transaction", "longest_word", "toxicity", "threat"]
    }
    estimates = [
        expr(
            f"double(percentile_approx({signal}, {quantile}, {int(1 / rank_error)})) AS {name}"
        )
        for name, (signal, quantile) in _build_quantile_specs(statistics).items()
    ]
    scored = with_signals(
        texts, models, [SignalFamily.TOXICITY, SignalFamily.STATISTICS]
    )
    return scored.groupBy(*PAIR_MONTH_KEYS).agg(
        count("*").alias("num_trans_sum"), *estimates
    )


def _aggregate_with_skew_handling(
    regular_df: DataFrame, skewed_df: DataFrame | None, statistics: Statistics
) -> DataFrame:
    summary = _aggregate_bounded_groups(
        regular_df.withColumn("num_trans", lit(1)), statistics
    )
    if skewed_df is not None:
        projected = skewed_df.withColumn("num_trans", lit(1)).select(
            *PAIR_MONTH_KEYS, "tx_day", *statistics
        )
        summary = summary.unionByName(
            _aggregate_large_groups(checkpoint(projected), statistics)
        )
    feature_columns = [
        f"{signal}_{name}" for signal, names in statistics.items() for name in names
    ]
    return summary.selectExpr(*PAIR_MONTH_KEYS, *feature_columns, *DAY_FEATURES)


def _build_simple_aggregates(statistics: Statistics) -> dict[str, str]:
    return {
        f"{signal}_{name}": f"{name}({signal})"
        for signal, names in statistics.items()
        for name in names
        if name not in QUANTILE_LEVELS
    }


def _build_quantile_specs(statistics: Statistics) -> dict[str, tuple[str, float]]:
    return {
        f"{signal}_{name}": (signal, QUANTILE_LEVELS[name])
        for signal, names in statistics.items()
        for name in names
        if name in QUANTILE_LEVELS
    }


def _aggregate_bounded_groups(payments: DataFrame, statistics: Statistics) -> DataFrame:
    """Aggregate groups of bounded size by collecting each into an array, several times cheaper than ``percentile``."""
    simple_aggs = _build_simple_aggregates(statistics)
    quantile_signals = list(
        dict.fromkeys(
            signal for signal, _ in _build_quantile_specs(statistics).values()
        )
    )
    array_exprs = {
        name: quantile_of_sorted(*spec)
        for name, spec in _build_quantile_specs(statistics).items()
    }
    for signal, stat in product(quantile_signals, ["min", "max"]):
        if simple_aggs.pop(f"{signal}_{stat}", None):
            array_exprs[f"{signal}_{stat}"] = f"array_{stat}({signal})"

    # Coalesce makes the elements non-nullable, so Spark sorts the arrays as primitives.
    struct_fields = "coalesce(unix_date(tx_day), 0) AS days" + "".join(
        f", coalesce({name}, 0) AS {name}" for name in quantile_signals
    )
    grouped = aggregate(
        payments,
        PAIR_MONTH_KEYS,
        {"members": f"collect_list(struct({struct_fields}))", **simple_aggs},
    )
    sorted_arrays = grouped.selectExpr(
        "*",
        *(
            f"sort_array(members.{name}) AS {name}"
            for name in ["days", *quantile_signals]
        ),
    )
    daily_counts_sql = "transform(array_distinct(days), day -> size(days) - size(array_remove(days, day)))"
    return sorted_arrays.selectExpr("*", f"{daily_counts_sql} AS per_day").selectExpr(
        *PAIR_MONTH_KEYS,
        *simple_aggs,
        *(f"{sql} AS {name}" for name, sql in array_exprs.items()),
        "bigint(size(per_day)) AS date",
        "bigint(array_max(per_day)) AS max_trans_in_day",
        "array_max(days) - array_min(days) AS day_between_max_min",
    )


def _aggregate_large_groups(payments: DataFrame, statistics: Statistics) -> DataFrame:
    """Aggregate groups of any size, shuffling only partial aggregates and value counts."""
    daily_counts = payments.groupBy(*PAIR_MONTH_KEYS, "tx_day").count()
    day_aggs = {
        "date": "count(*)",
        "max_trans_in_day": "max(count)",
        "day_between_max_min": "datediff(max(tx_day), min(tx_day))",
    }
    summary = aggregate(daily_counts, PAIR_MONTH_KEYS, day_aggs)
    if simple_aggs := _build_simple_aggregates(statistics):
        summary = summary.join(
            aggregate(payments, PAIR_MONTH_KEYS, simple_aggs), PAIR_MONTH_KEYS
        )
    if quantiles := _build_quantile_specs(statistics):
        summary = summary.join(
            compute_exact_quantiles(payments, PAIR_MONTH_KEYS, quantiles),
            PAIR_MONTH_KEYS,
        )
    return summary
