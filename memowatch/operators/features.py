"""Build the feature table from each pair's monthly, reciprocal and lagged features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from memowatch.columns import (
    ACCOUNT_PAIR_KEYS,
    LAGGED_FEATURES,
    MONTHLY_FEATURES,
    PAIR_MONTH_KEYS,
    RECIPROCAL_PREFIX,
    lag_prefix,
)
from memowatch.errors import require_columns
from memowatch.functions.calendar import month_index, shift_month
from memowatch.functions.fragments import double_array
from memowatch.operators.periods import Period
from memowatch.operators.prepare import with_undirected_key
from memowatch.operators.scaling import Scale, compute_monthly_min_max
from memowatch.operators.skew import repartition_by_row_count
from memowatch.session import max_task_rows


@dataclass(frozen=True)
class Features:
    """A feature table with the period and scale used to build it."""

    table: DataFrame
    period: Period
    scale: Scale


def build_period_features(
    unscaled: DataFrame,
    period: Period,
    carried: Sequence[str] = LAGGED_FEATURES,
    scale: Scale | None = None,
    compat: bool = False,
    replies: bool = True,
) -> Features:
    """Scale the pair-months in ``unscaled`` and build the feature table for ``period``.

    The input is read twice, so it should be materialised or checkpointed. The first pass warns about
    payments outside the period and, unless ``scale`` is given, fits one on the entire input.
    """
    monthly_stats = compute_monthly_min_max(unscaled).collect()
    period.warn_of_payments_outside(
        {row.year_month: row.payments for row in monthly_stats}
    )
    scale = scale or Scale.from_extremes(monthly_stats)
    row_count = sum(
        {
            row.year_month: row.pairs
            for row in monthly_stats
            if row.year_month in period.months
        }.values()
    )
    table = build_feature_table(
        scale.apply(unscaled),
        [period.year_month],
        period.lag,
        carried,
        compat,
        replies,
        row_count,
    )
    return Features(table, period, scale)


def build_feature_table(
    pair_months: DataFrame,
    months: Sequence[int] | None,
    lag: int,
    carried: Sequence[str] = LAGGED_FEATURES,
    compat: bool = False,
    replies: bool = True,
    row_count: int = 0,
) -> DataFrame:
    """Return the rows for ``months`` (None for all), adding reciprocal and lagged ``carried`` features.

    ``recip_X`` is X for the reverse pair in the same month, or the pair's own X if ``compat`` is set.
    These columns are omitted if ``replies`` is false.
    ``month_min<k>_X`` is X for the same pair ``k`` calendar months earlier. Missing rows yield 0;
    an inactive month is never forward-filled from an older one.

    All added columns use one window partitioned by account pair, with at most two rows per month.
    Its sort key differs by 4 between months and by 1 between the two directions, so each source row
    is at a fixed range offset even when rows are missing. Input bucketed by account pair is not
    shuffled; other input is repartitioned as needed for ``row_count``, if given.
    """
    require_columns(pair_months.columns, carried, "the pair-months")
    base_columns = [
        name for name in pair_months.columns if name not in ACCOUNT_PAIR_KEYS
    ]
    if months is not None:
        required_months = {
            shift_month(month, -months_ago)
            for month in months
            for months_ago in range(lag + 1)
        }
        pair_months = pair_months.where(col("year_month").isin(required_months))
    is_bucketed = set(ACCOUNT_PAIR_KEYS) <= set(pair_months.columns)
    if row_count > max_task_rows(pair_months.sparkSession) and not is_bucketed:
        pair_months = repartition_by_row_count(
            with_undirected_key(pair_months), ACCOUNT_PAIR_KEYS, row_count
        )

    def features_at_offset(offset: int) -> str:
        bound = f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
        frame = f"RANGE BETWEEN {bound} AND {bound}"
        return f"first(carried) OVER (PARTITION BY account_low, account_high ORDER BY step {frame})"

    reciprocal_sql = f"IF(sender_id = receiver_id, carried, coalesce({features_at_offset(-1)}, {features_at_offset(1)}))"
    sql_by_prefix = (
        {RECIPROCAL_PREFIX: "carried" if compat else reciprocal_sql} if replies else {}
    )
    sql_by_prefix.update(
        {
            lag_prefix(months_ago): features_at_offset(-4 * months_ago)
            for months_ago in range(1, lag + 1)
        }
    )

    sort_key = 4 * month_index(col("year_month")) + expr("int(sender_id > receiver_id)")
    table = (
        with_undirected_key(pair_months)
        .withColumns(
            {"step": sort_key, "carried": expr(f"struct({', '.join(carried)})")}
        )
        .selectExpr(
            *base_columns,
            *(f"{sql} AS {prefix}" for prefix, sql in sql_by_prefix.items()),
        )
    )
    if months is not None:
        table = table.where(col("year_month").isin(list(months)))
    copied_exprs = [
        f"coalesce({prefix}.{name}, 0) AS {prefix}{name}"
        for prefix in sql_by_prefix
        for name in carried
    ]
    return table.selectExpr(*base_columns, *copied_exprs)


def pack_copied_features(features: DataFrame) -> DataFrame:
    """Pack the reciprocal and lagged columns into the ``copied_features`` array, sorted by column name."""
    base_columns = [*PAIR_MONTH_KEYS, *MONTHLY_FEATURES]
    copied_columns = sorted(set(features.columns) - set(base_columns))
    return features.selectExpr(
        *base_columns, f"array({', '.join(copied_columns)}) AS copied_features"
    )


def pack_standard_features(
    features: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Pack all but the keys and ``extra_columns`` into ``own_features`` and ``copied_features``, sorted by name."""
    copied_columns = sorted(
        set(features.columns) - {*PAIR_MONTH_KEYS, *MONTHLY_FEATURES, *extra_columns}
    )
    array_exprs = {
        "own_features": double_array(sorted(MONTHLY_FEATURES)),
        "copied_features": double_array(copied_columns),
    }
    return features.withColumns(
        {name: expr(sql) for name, sql in array_exprs.items()}
    ).drop(*MONTHLY_FEATURES, *copied_columns)
