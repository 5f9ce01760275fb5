"""Payment frequency, reply and response-time metrics between accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    when,
)

from memowatch.columns import (
    ACCOUNT_PAIR_KEYS,
    TIME_ORDER_COLUMNS,
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
)
from memowatch.functions.amounts import is_low_value
from memowatch.functions.calendar import month_index, seconds_between, time_bucket
from memowatch.operators.features import build_feature_table
from memowatch.operators.ordered import before, with_running_aggregates
from memowatch.operators.prepare import (
    exclude_self_payments,
    deduplicate_payments,
    reverse_pairs,
    with_undirected_key,
)
from memowatch.operators.relationships import summarise
from memowatch.operators.skew import HotKeys, join_salted

HLL_PRECISION_BITS = 14


def aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    """Compute each pair's payment count, total amount and time span per calendar day. Supports streaming input."""
    return payments.groupBy(*PAIR_KEYS, "tx_day").agg(
        count("*").alias("payments"),
        F.sum("amount").alias("amount_sum"),
        F.min("tx_date").alias("first_tx_date"),
        F.max("tx_date").alias("last_tx_date"),
    )


def build_activity_history(deliveries: DataFrame, lag: int = 2) -> DataFrame:
    """Build unscaled activity features per pair-month, including reply and lag features. Needs no text model."""
    statistics = {
        "num_trans": ["sum"],
        "amount": ["mean"],
        "length_transaction": ["median"],
    }
    pair_months = summarise(
        deliveries.withColumn("length_transaction", length("tx_description")),
        statistics,
    )
    lagged_features = [
        "num_trans_sum",
        "amount_mean",
        "length_transaction_median",
        "date",
        "day_between_max_min",
    ]
    return build_feature_table(pair_months, None, lag, lagged_features)


def find_low_value_channels(deliveries: DataFrame, min_messages: int = 5) -> DataFrame:
    """Return pair-months with at least ``min_messages`` low-value payments containing text, and their reply counts."""
    text_length = length("tx_description").alias("size")
    payments = deduplicate_payments(
        exclude_self_payments(deliveries), *PAIR_MONTH_KEYS, "amount", text_length
    )
    pair_months = (
        payments.withColumn(
            "is_message", is_low_value(col("amount")) & (col("size") > 0)
        )
        .groupBy(*PAIR_MONTH_KEYS)
        .agg(
            expr("count(*) AS payments"),
            expr("count_if(is_message) AS messages"),
            expr("sum(IF(is_message, amount, 0)) AS message_amount"),
            expr("sum(IF(is_message, size, 0)) AS message_characters"),
        )
    )
    bidirectional_count = F.sum("payments").over(
        Window.partitionBy(least(*PAIR_KEYS), greatest(*PAIR_KEYS), "year_month")
    )
    return pair_months.withColumn(
        "replies", bidirectional_count - col("payments")
    ).where(col("messages") >= min_messages)


def estimate_distinct_senders(
    deliveries: DataFrame, window_months: int = 3
) -> DataFrame:
    """Estimate each receiver's distinct senders per month and over a rolling window of ``window_months`` months.

    Builds one HyperLogLog sketch per receiver and month (standard error under 1%) and merges them over the window.
    """
    monthly_sketches = (
        deduplicate_payments(deliveries, *PAIR_MONTH_KEYS)
        .groupBy("receiver_id", "year_month")
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("sender_id", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("receiver_id")
        .orderBy(month_index(col("year_month")))
        .rangeBetween(1 - window_months, 0)
    )
    return monthly_sketches.select(
        "receiver_id",
        "year_month",
        "payments",
        hll_sketch_estimate("sketch").alias("senders"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            f"senders_{window_months}_months"
        ),
    )


def _prepare_exchanges(deliveries: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return deduplicated payments, excluding self-payments, and the account pairs that are hot keys."""
    keyed_payments = with_undirected_key(exclude_self_payments(deliveries))
    return deduplicate_payments(
        keyed_payments, *ACCOUNT_PAIR_KEYS, "sender_id", "tx_date"
    ), HotKeys.find(keyed_payments, ACCOUNT_PAIR_KEYS)


def _with_receiver(exchanges: DataFrame) -> DataFrame:
    return exchanges.withColumn(
        "receiver_id", expr("IF(sender_id = account_low, account_high, account_low)")
    )


def find_next_replies(deliveries: DataFrame) -> DataFrame:
    """As-of join each payment to the first strictly later payment in the opposite direction, with the response time.

    Each payment is exploded into a probe row and a candidate reply (``is_answer``). Rows are scanned in descending
    time order, with probes before candidates on ties, so a probe's reply is the earliest candidate seen so far
    from the other account.
    """
    payments, hot_keys = _prepare_exchanges(deliveries)
    exploded = payments.withColumn("is_answer", expr("explode(array(false, true))"))
    earliest_reply_aggs = {
        f"from_{account_col}": before(
            "min",
            f"IF(is_answer AND sender_id = {account_col}, struct(tx_date, txn_id), NULL)",
        )
        for account_col in ACCOUNT_PAIR_KEYS
    }
    matched = with_running_aggregates(
        exploded,
        ACCOUNT_PAIR_KEYS,
        [desc("tx_date"), "is_answer", "txn_id"],
        earliest_reply_aggs,
        hot_keys,
    )
    reply = expr("IF(sender_id = account_low, from_account_high, from_account_low)")
    return _with_receiver(matched.where("NOT is_answer")).select(
        "txn_id",
        *PAIR_KEYS,
        reply["txn_id"].alias("reply_txn_id"),
        seconds_between(col("tx_date"), reply["tx_date"]).alias("reply_seconds"),
    )


def find_unanswered_streaks(deliveries: DataFrame) -> DataFrame:
    """Summarise each pair's streaks of consecutive payments with no reply in between."""
    payments, hot_keys = _prepare_exchanges(deliveries)
    running_count_aggs = {
        f"from_{account_col}": before("sum", f"int(sender_id = {account_col})")
        for account_col in ACCOUNT_PAIR_KEYS
    }
    running_counts = with_running_aggregates(
        payments, ACCOUNT_PAIR_KEYS, TIME_ORDER_COLUMNS, running_count_aggs, hot_keys
    )
    # Gaps and islands: all payments in a streak have the same number of preceding replies.
    prior_reply_count = expr(
        "IF(sender_id = account_low, from_account_high, from_account_low) AS answers"
    )
    streaks = running_counts.groupBy(
        *ACCOUNT_PAIR_KEYS, "sender_id", prior_reply_count
    ).agg(expr("count(*) AS size"), expr("min(tx_date) AS started_at"))
    pair_stats = streaks.groupBy(*ACCOUNT_PAIR_KEYS, "sender_id").agg(
        expr("sum(size) AS payments"),
        expr("count(*) AS streaks"),
        expr("max(size) AS longest_streak"),
        expr("min(struct(-size, started_at)).started_at AS longest_started_at"),
        expr("max(answers) AS answers"),
        expr("max_by(size, answers) AS last_streak"),
    )
    total_reply_count = F.sum("payments").over(
        Window.partitionBy(*ACCOUNT_PAIR_KEYS)
    ) - col("payments")
    open_streak = when(
        col("answers") == total_reply_count, col("last_streak")
    ).otherwise(0)
    return _with_receiver(pair_stats).select(
        *PAIR_KEYS,
        "payments",
        "streaks",
        "longest_streak",
        "longest_started_at",
        open_streak.alias("open_streak"),
    )


def join_replies_within(
    messages: DataFrame, replies: DataFrame, max_delay: str = "24 hours"
) -> DataFrame:
    """Join each message to all strictly later ``replies`` in the opposite direction within ``max_delay``.

    A reply falls in the message's time bucket or the next one, so the range join runs as an equi-join on buckets.
    """
    bucketed_messages = messages.select(
        "txn_id", *PAIR_KEYS, "tx_date", time_bucket("tx_date", max_delay).alias("slot")
    )
    bucketed_replies = reverse_pairs(replies).withColumn(
        "slot", time_bucket("tx_date", max_delay)
    )
    bucketed_replies = bucketed_replies.selectExpr(
        *PAIR_KEYS,
        "slot",
        "txn_id AS reply_txn_id",
        "tx_date AS replied_at",
        "emotion AS reply_emotion",
        "hostile AS reply_hostile",
    )
    return (
        join_salted(
            bucketed_messages.withColumn(
                "slot", expr("explode(array(slot, slot + 1))")
            ),
            bucketed_replies,
            [*PAIR_KEYS, "slot"],
        )
        .where(f"replied_at > tx_date AND replied_at - tx_date <= INTERVAL {max_delay}")
        .withColumn("reply_seconds", seconds_between(col("tx_date"), col("replied_at")))
        .select(
            "txn_id",
            "reply_txn_id",
            *PAIR_KEYS,
            "reply_seconds",
            "reply_emotion",
            "reply_hostile",
        )
    )
