"""Daily and monthly trends in hostile contact.

The input has one row per payment with a ``hostile`` flag. Payments are pre-aggregated by pair and day
or month before windowing, so the size of a window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    row_number,
    struct,
    unix_date,
)

from memowatch.columns import TIME_ORDER_COLUMNS, PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.functions.calendar import interval, month_index, time_bucket
from memowatch.operators.ordered import top_n_per_group
from memowatch.operators.prepare import exclude_self_payments


def _aggregate_monthly(scored: DataFrame, *extra_aggregates: Column) -> DataFrame:
    counts = scored.groupBy(*PAIR_MONTH_KEYS).agg(
        count_if("hostile").alias("hostile_payments"), *extra_aggregates
    )
    return counts.withColumn("month", month_index(col("year_month")))


def compute_receiver_exposure(scored: DataFrame) -> DataFrame:
    """Count total and first-time hostile senders for each receiver and month with a hostile message."""
    pair_months = _aggregate_monthly(
        exclude_self_payments(scored), count("*").alias("payments")
    )
    first_hostile_month = expr("min(IF(hostile_payments > 0, month, NULL))").over(
        Window.partitionBy(*PAIR_KEYS)
    )
    return (
        pair_months.withColumn("first_hostile", first_hostile_month)
        .groupBy("receiver_id", "year_month")
        .agg(
            expr("sum(payments) AS payments"),
            expr("count(*) AS senders"),
            expr("sum(hostile_payments) AS hostile_payments"),
            expr("count_if(hostile_payments > 0) AS hostile_senders"),
            expr("count_if(month = first_hostile) AS new_hostile_senders"),
        )
        .where("hostile_senders > 0")
    )


def find_escalations(scored: DataFrame) -> DataFrame:
    """Find pair-months that end three calendar months of strictly increasing hostile message counts."""
    pair_months = _aggregate_monthly(scored, F.max("threat").alias("max_threat")).where(
        "hostile_payments > 0"
    )
    month_window = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    lagged_counts = {
        f"month_min{lag}_hostile": F.sum("hostile_payments").over(
            month_window.rangeBetween(-lag, -lag)
        )
        for lag in (1, 2)
    }
    return (
        pair_months.withColumns(lagged_counts)
        .fillna(0, list(lagged_counts))
        .where(
            "hostile_payments > month_min1_hostile AND month_min1_hostile > month_min2_hostile"
        )
        .select(*PAIR_MONTH_KEYS, "hostile_payments", *lagged_counts, "max_threat")
    )


def find_hostile_episodes(scored: DataFrame) -> DataFrame:
    """Find runs of consecutive months with a hostile message, and the gap before each (gaps and islands)."""
    month_window = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    pair_months = _aggregate_monthly(scored.where("hostile")).withColumns(
        {
            "spell": col("month") - row_number().over(month_window),
            "pause": col("month") - F.lag("month").over(month_window) - 1,
        }
    )
    return (
        pair_months.groupBy(*PAIR_KEYS, "spell")
        .agg(
            expr("min(year_month) AS first_month"),
            expr("max(year_month) AS last_month"),
            expr("int(count(*)) AS months"),
            expr("sum(hostile_payments) AS hostile_payments"),
            expr("min_by(pause, month) AS quiet_months_before"),
        )
        .drop("spell")
    )


def compute_rolling_activity(scored: DataFrame, window_days: int = 30) -> DataFrame:
    """Aggregate each pair's activity over the trailing ``window_days`` days, for each day it has a payment."""
    daily = scored.groupBy(*PAIR_KEYS, expr("date(tx_date) AS tx_day")).agg(
        expr("count(*) AS sent"),
        expr("count_if(hostile) AS hostile"),
        expr("sum(toxicity) AS toxicity"),
    )
    rolling_window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(unix_date("tx_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        *PAIR_KEYS,
        "tx_day",
        F.sum("sent").over(rolling_window).alias("payments"),
        count("*").over(rolling_window).alias("active_days"),
        F.max("sent").over(rolling_window).alias("max_trans_in_day"),
        F.sum("hostile").over(rolling_window).alias("hostile_payments"),
        (
            F.sum("toxicity").over(rolling_window) / F.sum("sent").over(rolling_window)
        ).alias("toxicity_mean"),
    )


def find_first_triggers(
    hostile_payments: DataFrame, min_messages: int = 3, duration: str = "168 hours"
) -> DataFrame:
    """Find each pair's ``trigger``: the first hostile payment to reach ``min_messages`` within ``duration``.

    A time bucket of that duration with enough payments has a trigger among its first ``min_messages``
    rows. Its later rows can never be the first trigger, so they are dropped before the per-pair sort.
    """
    bucketed = hostile_payments.withColumn("slot", time_bucket("tx_date", duration))
    candidates = top_n_per_group(
        bucketed, [*PAIR_KEYS, "slot"], TIME_ORDER_COLUMNS, min_messages, "place"
    )
    span_start = F.lag("tx_date", min_messages - 1).over(
        Window.partitionBy(*PAIR_KEYS).orderBy(*TIME_ORDER_COLUMNS)
    )
    return (
        candidates.withColumn("span", col("tx_date") - span_start)
        .where(col("span") <= interval(duration))
        .groupBy(*PAIR_KEYS)
        .agg(F.min(struct(*TIME_ORDER_COLUMNS)).alias("trigger"))
    )
