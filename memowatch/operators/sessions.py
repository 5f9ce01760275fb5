"""Gap-based sessionization of payments into bursts (one direction) and conversations (both directions)."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from memowatch.columns import ACCOUNT_PAIR_KEYS, TIME_ORDER_COLUMNS, PAIR_KEYS
from memowatch.functions.calendar import interval, time_bucket, year_month
from memowatch.functions.fragments import aggregate, double_literal, sigmoid
from memowatch.models.signal import compute_signals
from memowatch.models.splitter import WordSplitter
from memowatch.models.text_models import SpellingCorrector
from memowatch.models.token_weights import TokenWeightModel
from memowatch.operators.cleaning import with_clean_description
from memowatch.operators.ordered import (
    SLICE_COLUMN,
    before,
    with_range_slices,
    with_running_in_groups,
    with_running_in_slices,
)
from memowatch.operators.prepare import exclude_self_payments, with_undirected_key
from memowatch.operators.skew import HotKeys

# An inactivity gap longer than this ends a burst or a conversation.
SESSION_GAP = "30 minutes"
BURST_KEYS = [*PAIR_KEYS, "started_at"]
# The aggregate function applied to each column when merging partial conversations.
CONVERSATION_AGGREGATES = {
    "started_at": "min",
    "ended_at": "max",
    "payments_from_low": "sum",
    "payments_from_high": "sum",
}


def score_bursts(
    raw_payments: DataFrame,
    splitter: WordSplitter,
    model: TokenWeightModel,
    corrector: SpellingCorrector | None = None,
) -> DataFrame:
    """Concatenate the descriptions of each burst of two or more payments and score them as one message."""
    key_columns = [*PAIR_KEYS, *TIME_ORDER_COLUMNS]
    text_column = "processed_description"

    def clean_descriptions(df: DataFrame) -> DataFrame:
        return with_clean_description(df, splitter, repairer=corrector).select(
            *key_columns, text_column
        )

    def with_term_weight(payments: DataFrame) -> DataFrame:
        return compute_signals(
            payments,
            key_columns,
            model.term_weight(col(text_column), "toxicity"),
            bulky=[text_column],
        )

    hot_keys = HotKeys.find(raw_payments, PAIR_KEYS)
    non_hot_df = with_term_weight(
        clean_descriptions(hot_keys.other_rows(raw_payments))
        .repartition(*PAIR_KEYS)
        .distinct()
    )
    bursts_df = _concat_burst_parts(
        _assign_bursts(non_hot_df, with_running_in_groups),
        BURST_KEYS,
        TIME_ORDER_COLUMNS,
    )
    if hot_keys:
        # Pre-aggregate hot pairs per range slice so that no single task sorts all of a pair's payments.
        sliced_df = with_range_slices(
            with_term_weight(
                clean_descriptions(hot_keys.hot_rows(raw_payments)).dropDuplicates(
                    key_columns
                )
            ),
            PAIR_KEYS,
            TIME_ORDER_COLUMNS,
        )
        parts_df = _assign_bursts(
            sliced_df, partial(with_running_in_slices, slices=[SLICE_COLUMN])
        )
        bursts_df = bursts_df.union(
            _concat_burst_parts(
                _concat_burst_parts(
                    parts_df, [*BURST_KEYS, SLICE_COLUMN], TIME_ORDER_COLUMNS
                ),
                BURST_KEYS,
                [SLICE_COLUMN],
            )
        )

    bias = double_literal(model.bias("toxicity"))
    return bursts_df.where("payments > 1").selectExpr(
        *BURST_KEYS,
        "ended_at",
        "payments",
        "joined_text",
        f"{sigmoid(f'{bias} + total_weight')} AS joined_toxicity",
        f"{sigmoid(f'{bias} + top_weight')} AS max_toxicity",
    )


def _assign_bursts(
    payments: DataFrame, running_agg_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Assign each payment to a burst, identified by its start time ``started_at``."""
    lagged_df = running_agg_fn(
        payments, PAIR_KEYS, TIME_ORDER_COLUMNS, {"previous": before("max", "tx_date")}
    )
    boundaries_df = lagged_df.withColumn(
        "opens",
        expr(f"IF(tx_date - previous <= INTERVAL {SESSION_GAP}, NULL, tx_date)"),
    )
    return running_agg_fn(
        boundaries_df, PAIR_KEYS, TIME_ORDER_COLUMNS, {"opened": before("max", "opens")}
    ).selectExpr(
        "*",
        "coalesce(opens, opened) AS started_at",
        "tx_date AS ended_at",
        "1 AS payments",
        "processed_description AS joined_text",
        "term_weight AS total_weight",
        "term_weight AS top_weight",
    )


def _concat_burst_parts(
    parts_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sorted_parts_sql = (
        f"sort_array(collect_list(struct({', '.join(order)}, joined_text)))"
    )
    return parts_df.groupBy(*keys).agg(
        expr("max(ended_at) AS ended_at"),
        expr("sum(payments) AS payments"),
        expr(f"array_join({sorted_parts_sql}.joined_text, ' ') AS joined_text"),
        expr("sum(total_weight) AS total_weight"),
        expr("max(top_weight) AS top_weight"),
    )


def aggregate_conversation_slots(payments: DataFrame) -> DataFrame:
    """Aggregate payments per account pair and time slot. A slot is too short to contain a session gap."""
    undirected_df = with_undirected_key(exclude_self_payments(payments))
    slots = undirected_df.groupBy(
        *ACCOUNT_PAIR_KEYS, time_bucket("tx_date", SESSION_GAP).alias("slot")
    )
    return slots.agg(
        expr("min(tx_date) AS started_at"),
        expr("max(tx_date) AS ended_at"),
        expr("count_if(sender_id = account_low) AS payments_from_low"),
        expr("count_if(sender_id = account_high) AS payments_from_high"),
    ).select(
        *ACCOUNT_PAIR_KEYS,
        *CONVERSATION_AGGREGATES,
        year_month("started_at").alias("year_month"),
    )


def merge_conversations(conversations: DataFrame, within: str) -> DataFrame:
    """Merge partial or complete conversations that share a ``within`` value and are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*ACCOUNT_PAIR_KEYS, within).orderBy(
        "started_at", "ended_at"
    )
    gap = col("started_at") - F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = conversations.withColumn(
        "after_pause", gap > interval(SESSION_GAP)
    ).withColumn("conversation", count_if("after_pause").over(window))
    aggregations = {
        name: f"{agg_fn}({name})" for name, agg_fn in CONVERSATION_AGGREGATES.items()
    }
    return aggregate(
        sessionized_df, [*ACCOUNT_PAIR_KEYS, within, "conversation"], aggregations
    ).drop("conversation")


def merge_across_month_boundaries(monthly_df: DataFrame) -> DataFrame:
    """Merge per-month conversations across months. Only the few near a month boundary are sorted together."""
    is_near_boundary = year_month(
        col("started_at") - interval(SESSION_GAP)
    ) != year_month(col("ended_at") + interval(SESSION_GAP))
    keyed_df = monthly_df.withColumn(
        "alone", when(~is_near_boundary, col("started_at"))
    )
    return merge_conversations(keyed_df, within="alone").drop("alone")
