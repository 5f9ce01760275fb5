"""Monthly data quality and signal reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from memowatch.columns import PAIR_KEYS, PAIR_MONTH_KEYS, REQUIRED_COLUMNS
from memowatch.functions.amounts import parse_amount
from memowatch.functions.calendar import year_month
from memowatch.operators.ordered import compute_exact_quantiles
from memowatch.session import checkpoint

LATE_ARRIVAL_THRESHOLD = "24 hours"


def compute_feed_quality(payments: DataFrame) -> DataFrame:
    """Count redelivered, incomplete, malformed, late and double-entered records in the raw feed per month.

    Payments with a null date are reported under month 0. ``lookalikes`` counts duplicates that differ only in ``txn_id``.
    """
    is_late = expr(
        f"posted_at - tx_date > INTERVAL {LATE_ARRIVAL_THRESHOLD} AS is_late"
    )
    delivery_counts = payments.groupBy("txn_id", *REQUIRED_COLUMNS, is_late).count()
    counts_by_content = delivery_counts.groupBy(*REQUIRED_COLUMNS).agg(
        expr("sum(count) AS deliveries"),
        expr("count(*) AS receipts"),
        expr("count_if(is_late) AS late"),
    )
    month = coalesce(year_month("tx_date"), lit(0)).alias("year_month")
    return (
        counts_by_content.withColumn("amount", parse_amount(col("amount")))
        .groupBy(month)
        .agg(
            expr("sum(deliveries) AS delivered_rows"),
            expr("sum(receipts) AS payments"),
            expr(
                "sum(IF(sender_id IS NULL OR receiver_id IS NULL, receipts, 0)) AS missing_party"
            ),
            expr("sum(IF(tx_description <> '', 0, receipts)) AS empty_description"),
            expr("sum(IF(amount IS NULL, receipts, 0)) AS bad_amount"),
            expr("sum(late) AS posted_late"),
            expr("sum(receipts - 1) AS lookalikes"),
        )
    )


def build_signal_report(scored: DataFrame) -> DataFrame:
    """Aggregate volume and toxicity by month and emotion. Month 0 and emotion ``all`` mark the totals."""
    group_keys = ["year_month", "emotion"]
    payments = checkpoint(
        scored.select(*PAIR_MONTH_KEYS, "emotion", "toxicity", "hostile")
    )
    exploded = payments.withColumn(
        "year_month", expr("explode(array(year_month, 0))")
    ).withColumn("emotion", expr("explode(array(emotion, 'all'))"))
    totals = exploded.groupBy(*group_keys).agg(
        count("*").alias("payments"),
        count_if("hostile").alias("hostile_payments"),
        count_distinct(*PAIR_KEYS).alias("pairs"),
        avg("toxicity").alias("toxicity_mean"),
    )
    return totals.join(
        compute_exact_quantiles(
            exploded, group_keys, {"toxicity_percentile": ("toxicity", 0.75)}
        ),
        group_keys,
    )
