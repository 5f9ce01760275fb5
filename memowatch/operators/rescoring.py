"""Rescore a closed month to include late-arriving payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from memowatch.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.functions.calendar import (
    first_day_of_month,
    timestamp_ntz_literal,
    shift_month,
)
from memowatch.models.classifiers import Classifier
from memowatch.models.text_models import TextModels
from memowatch.operators.features import build_feature_table
from memowatch.operators.periods import Request, list_months
from memowatch.operators.prepare import split_by_posting_time, usable_deliveries
from memowatch.operators.relationships import pair_months
from memowatch.operators.scaling import fit_and_scale
from memowatch.operators.scoring import probabilities
from memowatch.operators.signals import ALERT_THRESHOLD
from memowatch.operators.skew import join_skewed
from memowatch.session import checkpoint, run_concurrently


def score_as_of_and_current(
    payments: DataFrame, models: TextModels, classifier: Classifier, month: int
) -> list[DataFrame]:
    """Score ``month`` with no lag, first from payments posted by month end and then including late arrivals.

    Both versions exclude later months. Only pair-months affected by late payments are recomputed.
    """
    month_end = first_day_of_month(shift_month(month, 1))
    history = payments.where(col("tx_date") < timestamp_ntz_literal(month_end))
    deliveries = usable_deliveries(history)
    Request(month % 100, month // 100, lag=0).resolve(list_months(deliveries))

    on_time, late = map(usable_deliveries, split_by_posting_time(history, month_end))
    affected_keys = checkpoint(late.select(*PAIR_MONTH_KEYS).distinct())
    as_of_features, recomputed_features = run_concurrently(
        payments.sparkSession,
        lambda: checkpoint(pair_months(on_time, models)),
        lambda: checkpoint(
            pair_months(
                join_skewed(deliveries, affected_keys, PAIR_MONTH_KEYS, "left_semi"),
                models,
            )
        ),
    )
    current_features = as_of_features.join(
        affected_keys, PAIR_MONTH_KEYS, "left_anti"
    ).unionByName(recomputed_features)

    def scale_and_score(unscaled: DataFrame) -> DataFrame:
        scaled = fit_and_scale(unscaled.withColumn("payments", col("num_trans_sum")))
        return probabilities(
            build_feature_table(scaled, [month], lag=0),
            classifier,
            [*PAIR_MONTH_KEYS, "payments"],
        )

    return run_concurrently(
        payments.sparkSession,
        lambda: scale_and_score(as_of_features),
        lambda: scale_and_score(current_features),
    )


def compare_scores(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare the score of each pair in ``after_df`` with its score in ``before_df``, if any."""
    previous_scores = before_df.selectExpr(
        *PAIR_KEYS,
        "payments AS payments_before",
        "probability_abuse AS probability_before",
    )
    was_flagged = f"coalesce(probability_before >= {ALERT_THRESHOLD}, false)"
    return after_df.join(previous_scores, PAIR_KEYS, "left").selectExpr(
        *PAIR_KEYS,
        "probability_before",
        "probability_abuse AS probability_after",
        "payments - coalesce(payments_before, 0) AS late_payments",
        f"probability_abuse >= {ALERT_THRESHOLD} AND NOT {was_flagged} AS newly_flagged",
    )
