"""Build review queues, transcripts and reports for case investigators from pair scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from memowatch.columns import (
    ACCOUNT_PAIR_KEYS,
    TIME_ORDER_COLUMNS,
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
)
from memowatch.functions.fragments import truncate_score, unit_bin
from memowatch.models.text_models import TextModels
from memowatch.operators.ordered import before, top_n_per_group, with_running_aggregates
from memowatch.operators.prepare import exclude_self_payments, with_undirected_key
from memowatch.operators.signals import ALERT_THRESHOLD, SignalFamily, with_signals
from memowatch.operators.skew import join_skewed
from memowatch.session import checkpoint


def _order_by_score_desc(score_col: str) -> Column:
    return expr(truncate_score(score_col)).desc()


def filter_flagged(scores: DataFrame) -> DataFrame:
    """Return the scores at or above the alert threshold."""
    return scores.where(col("probability_abuse") >= ALERT_THRESHOLD)


def get_top_pairs(scores: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` highest-scoring pairs, with their 1-based rank in ``position``."""
    sort_cols = [_order_by_score_desc("probability_abuse"), *PAIR_KEYS]
    top_pairs = scores.orderBy(*sort_cols).limit(limit)
    return top_pairs.withColumn(
        "position", row_number().over(Window.partitionBy(lit(0)).orderBy(*sort_cols))
    )


def _with_toxicity(texts: DataFrame, models: TextModels) -> DataFrame:
    return with_signals(
        texts, models, [SignalFamily.TOXICITY], bulky=["tx_description"]
    ).select(*texts.columns, "toxicity")


def build_review_queue(
    scores: DataFrame,
    deliveries: DataFrame,
    models: TextModels,
    max_pairs: int = 100,
    max_messages: int = 3,
) -> DataFrame:
    """Return the top ``max_pairs`` pairs, each with its ``max_messages`` most toxic messages of the scored month."""
    queue = checkpoint(get_top_pairs(scores, max_pairs))
    case_cols = ["position", *PAIR_KEYS, "probability_abuse"]
    payment_cols = ["txn_id", "tx_date", "tx_description"]
    scored = _with_toxicity(
        join_skewed(deliveries, queue, PAIR_MONTH_KEYS).select(
            *case_cols, *payment_cols
        ),
        models,
    )
    evidence = top_n_per_group(
        scored,
        ["position"],
        [_order_by_score_desc("toxicity"), "txn_id"],
        max_messages,
        "evidence_no",
    )
    return evidence.select(
        "position", "evidence_no", *case_cols[1:], *payment_cols, "toxicity"
    )


def build_transcripts(
    cases: DataFrame, deliveries: DataFrame, models: TextModels
) -> DataFrame:
    """Return the payments in both directions for each pair in ``cases``, numbered chronologically."""
    payment_cols = ["txn_id", "direction", "tx_date", "amount", "tx_description"]
    keyed_payments = (
        with_undirected_key(deliveries)
        .withColumnRenamed("sender_id", "payer")
        .drop("receiver_id")
    )
    case_payments = join_skewed(
        keyed_payments,
        with_undirected_key(checkpoint(cases.select(*PAIR_KEYS))),
        ACCOUNT_PAIR_KEYS,
    ).withColumn("direction", expr("IF(payer = sender_id, 'sent', 'reply')"))
    scored = checkpoint(
        _with_toxicity(case_payments.select(*PAIR_KEYS, *payment_cols), models)
    )
    numbered = with_running_aggregates(
        scored, PAIR_KEYS, TIME_ORDER_COLUMNS, {"earlier": before("sum", "1")}
    )
    return numbered.selectExpr(
        *PAIR_KEYS, "earlier + 1 AS line_no", *payment_cols, "toxicity"
    )


def with_case_details(
    scores: DataFrame, queue: DataFrame, transcripts: DataFrame, month: int
) -> DataFrame:
    """Add queue position, evidence IDs and transcript length to labelled ``scores``. They are null outside ``month``."""
    queue_summary = queue.groupBy(*PAIR_KEYS).agg(
        expr("min(position) AS queue_position"),
        expr(
            "sort_array(collect_list(struct(evidence_no, txn_id))).txn_id AS evidence_txn_ids"
        ),
    )
    case_details = queue_summary.join(
        transcripts.groupBy(*PAIR_KEYS).count(), PAIR_KEYS, "full"
    ).withColumn("year_month", lit(month))
    return scores.join(case_details, PAIR_MONTH_KEYS, "left").selectExpr(
        *PAIR_MONTH_KEYS,
        "label",
        "probability_abuse",
        "queue_position",
        "evidence_txn_ids",
        f"IF(year_month = {month}, coalesce(count, 0), NULL) AS transcript_lines",
    )


def aggregate_by_sender(scores: DataFrame) -> DataFrame:
    """Aggregate pair scores by sender to find senders who target multiple receivers."""
    return (
        exclude_self_payments(scores)
        .groupBy("sender_id")
        .agg(
            expr("count(*) AS receivers"),
            expr(
                f"count_if(probability_abuse >= {ALERT_THRESHOLD}) AS flagged_receivers"
            ),
            expr("max(probability_abuse) AS max_probability"),
            expr(
                f"min(struct(-{truncate_score('probability_abuse')}, receiver_id)).receiver_id AS top_receiver_id"
            ),
        )
    )


def find_model_disagreements(
    long_scores: DataFrame, short_scores: DataFrame
) -> DataFrame:
    """Return the pairs flagged by exactly one of the three-month (long) and one-month (short) models."""
    joined = long_scores.selectExpr(
        *PAIR_KEYS, "probability_abuse AS probability_long"
    ).join(
        short_scores.selectExpr(*PAIR_KEYS, "probability_abuse AS probability_short"),
        PAIR_KEYS,
    )
    flagged_by_long, flagged_by_short = (
        col(name) >= ALERT_THRESHOLD
        for name in ("probability_long", "probability_short")
    )
    return joined.where(flagged_by_long != flagged_by_short).withColumn(
        "flagged_by", when(flagged_by_long, "long").otherwise("short")
    )


def estimate_score_cutoffs(
    scores: DataFrame,
    top_per_mille: Sequence[int] = (1, 10, 100),
    rank_error: float = 0.00005,
) -> DataFrame:
    """Estimate the monthly score cutoff for the top N per thousand pairs, for each N in ``top_per_mille``."""
    quantiles = [1 - per_mille / 1000 for per_mille in top_per_mille]
    monthly_cutoffs = scores.groupBy("year_month").agg(
        count("*").alias("pairs"),
        percentile_approx("probability_abuse", quantiles, int(1 / rank_error)).alias(
            "cutoff"
        ),
    )
    exploded_cutoffs = inline(
        arrays_zip(lit(list(top_per_mille)).alias("top_per_mille"), "cutoff")
    )
    return monthly_cutoffs.select("year_month", "pairs", exploded_cutoffs).select(
        "year_month", "top_per_mille", "pairs", "cutoff"
    )


def draw_audit_sample(
    scores: DataFrame, per_band: int = 20, num_bands: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by score band, with sampling weights that make it representative of all pairs.

    Pairs are selected by a seeded hash of their IDs, so the sample is independent of row order and partitioning.
    """
    banded = scores.selectExpr(
        *PAIR_KEYS,
        f"{unit_bin('probability_abuse', num_bands)} AS band",
        "probability_abuse",
    )
    band_sizes = banded.groupBy("band").agg(count("*").alias("band_pairs"))
    sample = top_n_per_group(
        banded,
        ["band"],
        [xxhash64(lit(seed), *PAIR_KEYS), *PAIR_KEYS],
        per_band,
        "draw",
    )
    return sample.join(band_sizes, "band").selectExpr(
        *banded.columns,
        "band_pairs",
        f"band_pairs / least(band_pairs, {per_band}) AS weight",
    )
