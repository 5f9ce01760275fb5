"""Train token-weight models on labeled messages.

There is no minimum term frequency, and the model is never collected to the driver. The output has the
``token_weights`` table schema, so it is a drop-in replacement for the default model.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    when,
)

from memowatch.columns import BIAS_TERM, EMOTIONS, TOXICITY_CLASSES
from memowatch.errors import ModelError
from memowatch.functions.text import extract_terms
from memowatch.models.softmax import fit_softmax_regression
from memowatch.models.splitter import Splitter
from memowatch.operators.cleaning import with_clean_description
from memowatch.session import checkpoint

# Pseudo-count that smooths each term toward the class base rate, so a few occurrences barely change its weight.
PRIOR_MESSAGES = 5
# Allow for occasional annotator errors, and favor sparse weights because most words do not predict emotion.
EMOTION_FIT_PARAMS = {"penalty": 0.1, "sparsity": 0.5, "slips": 0.1}


def train_toxicity_weights(messages_df: DataFrame, splitter: Splitter) -> DataFrame:
    """Estimate weights for each toxicity class from term counts in the messages with non-null ``toxic_classes``.

    A class's bias is its log odds over all messages. A term's weight is the log odds over
    the messages that contain it, minus that bias.
    """
    labels = {name: array_contains("toxic_classes", name) for name in TOXICITY_CLASSES}
    return _unpivot_weights(
        _compute_log_odds(
            messages_df.where("toxic_classes IS NOT NULL"), labels, splitter
        )
    )


def train_emotion_weights(
    messages_df: DataFrame, splitter: Splitter, passes: int = 12, **fit_params: float
) -> DataFrame:
    """Fit weights for each emotion by softmax regression on the messages with a non-null ``rated_emotion``.

    Emotions are mutually exclusive, so their weights are fitted jointly. Neutral is the reference class,
    so it is predicted when no logit is positive. Uninformative terms are omitted. ``fit_params`` overrides
    ``EMOTION_FIT_PARAMS``; see :func:`fit_softmax_regression`.
    """
    labeled_df = _with_tokens(messages_df.where("rated_emotion IS NOT NULL"), splitter)
    weights_df = fit_softmax_regression(
        labeled_df.selectExpr("tokens", "rated_emotion AS label"),
        EMOTIONS,
        passes,
        **EMOTION_FIT_PARAMS | fit_params
    )
    return _unpivot_weights(
        weights_df.withColumns({name: col(name) - col("neutral") for name in EMOTIONS})
    )


def _with_tokens(labeled_df: DataFrame, splitter: Splitter) -> DataFrame:
    """Add a ``tokens`` column with the distinct terms of the cleaned text, plus the bias token in every message."""
    if labeled_df.isEmpty():
        raise ModelError("there are no rated messages to train on")
    tokens = array_append(
        array_distinct(extract_terms(col("processed_description"))), BIAS_TERM
    )
    return with_clean_description(labeled_df, splitter).withColumn("tokens", tokens)


def _compute_log_odds(
    labeled_df: DataFrame, labels: Mapping[str, Column], splitter: Splitter
) -> DataFrame:
    """Return one row per ``token`` with a column of smoothed log-odds weights per class."""
    tokens_df = (
        _with_tokens(labeled_df, splitter)
        .withColumns(labels)
        .select(*labels, explode("tokens").alias("token"))
    )
    positive_counts = [count_if(name).alias(name) for name in labels]
    counts_df = checkpoint(
        tokens_df.groupBy("token").agg(count("*").alias("uses"), *positive_counts)
    )
    totals = counts_df.where(col("token") == BIAS_TERM).first()

    def compute_weight(name: str) -> Column:
        base_rate = lit((totals[name] + 0.5) / (totals.uses + 1))
        smoothed_rate = (col(name) + PRIOR_MESSAGES * base_rate) / (
            col("uses") + PRIOR_MESSAGES
        )
        return when(col("token") == BIAS_TERM, _logit(base_rate)).otherwise(
            _logit(smoothed_rate) - _logit(base_rate)
        )

    return counts_df.select(
        "token", *(compute_weight(name).alias(name) for name in labels)
    )


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _unpivot_weights(weights_df: DataFrame) -> DataFrame:
    return weights_df.unpivot("token", None, "class_name", "weight")
