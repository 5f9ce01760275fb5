"""Prepare human-rated messages for training and evaluating text models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from memowatch.columns import EMOTIONS, TOXICITY_CLASSES
from memowatch.functions.text import null_to_empty
from memowatch.models.text_models import TextModels
from memowatch.operators.evaluation import OUTCOME_COLUMNS, compute_binary_metrics
from memowatch.operators.signals import SignalFamily, with_signals


def normalize_rated_messages(rated_messages: DataFrame) -> DataFrame:
    """Rename ``text`` to the text models' input column. ``rated_emotion`` is null for unknown emotions."""
    return rated_messages.select(
        "message_id",
        "held_out",
        "toxic_classes",
        when(col("emotion").isin(EMOTIONS), col("emotion")).alias("rated_emotion"),
        null_to_empty("text").alias("tx_description"),
    )


def predict_emotions(messages: DataFrame, models: TextModels) -> DataFrame:
    """Return the rated and predicted emotion for each message."""
    predictions = with_signals(
        messages.select("message_id", "rated_emotion", "tx_description"),
        models,
        [SignalFamily.EMOTION],
    )
    return predictions.selectExpr(
        "message_id", "rated_emotion", "emotion AS predicted_emotion"
    )


def evaluate_toxicity_model(messages: DataFrame, models: TextModels) -> DataFrame:
    """Compute the toxicity model's confusion counts and ROC AUC per class on the rated messages."""
    rated = messages.where("toxic_classes IS NOT NULL").select(
        "message_id", "toxic_classes", "tx_description"
    )
    stack_args = ", ".join(
        f"'{name}', {name}, int(array_contains(toxic_classes, '{name}') IS TRUE)"
        for name in TOXICITY_CLASSES
    )
    predictions = with_signals(rated, models, [SignalFamily.TOXICITY]).selectExpr(
        f"stack({len(TOXICITY_CLASSES)}, {stack_args}) AS (class_name, score, label)"
    )
    return compute_binary_metrics(predictions, "class_name", TOXICITY_CLASSES).select(
        "class_name", *OUTCOME_COLUMNS, "roc_auc"
    )
