"""Jobs for retraining models and running unsupervised models."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from memowatch.columns import PAIR_MONTH_KEYS, feature_names
from memowatch.models import text_training, training, unsupervised
from memowatch.models.token_weights import TokenWeightModel
from memowatch.operators.casework import with_case_details
from memowatch.operators.evaluation import METRICS, compute_binary_metrics
from memowatch.operators.periods import Request, get_scorable_months
from memowatch.operators.ratings import predict_emotions
from memowatch.operators.scaling import Scale
from memowatch.operators.scoring import probabilities
from memowatch.operators.signals import SignalFamily, with_signals
from memowatch.operators.verdicts import with_label
from memowatch.plans.casework import case_transcripts, review_queue_evidence
from memowatch.plans.evaluation import threshold_sweep
from memowatch.plans.history import backfill_monthly_scores
from memowatch.plans.shared import (
    LONG_LAG,
    attach_labels,
    build_monthly_features,
    get_available_months,
    get_scaled_pair_months,
    get_unscaled_pair_months,
)
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def _build_one_month_examples(tables: Tables) -> DataFrame:
    return attach_labels(tables, build_monthly_features(tables, None, lag=0))


def _report_metrics(
    scores: DataFrame, key: str, groups: list[int], output: Output
) -> None:
    labeled_scores = scores.where("label IS NOT NULL").withColumnRenamed(
        "probability_abuse", "score"
    )
    for row in output.write(
        compute_binary_metrics(labeled_scores, key, groups).select(key, *METRICS)
    ).collect():
        log.info(f"held-out results: {row.asDict()}")


def _train(
    tables: Tables, output: Output, lag: int
) -> tuple[training.TrainedClassifier, int]:
    """Train and save a model on labeled pair-months before the latest month. Return the reloaded model and that month."""
    available_months = get_available_months(tables)
    latest_month = Request(lag=lag).resolve(available_months).year_month
    scale = Scale.fit(get_unscaled_pair_months(tables))
    training_months = [
        month
        for month in get_scorable_months(available_months, lag)
        if month < latest_month
    ]
    examples = attach_labels(
        tables, build_monthly_features(tables, training_months, lag, scale)
    )
    training.train_classifier(examples, feature_names(lag), scale).save(
        output / "model"
    )
    return training.TrainedClassifier.load(output / "model"), latest_month


def _train_and_score(tables: Tables, output: Output, lag: int) -> DataFrame:
    classifier, latest_month = _train(tables, output, lag)
    features = build_monthly_features(tables, [latest_month], lag, classifier.scale)
    scores = probabilities(
        attach_labels(tables, features, "left"), classifier, [*PAIR_MONTH_KEYS, "label"]
    )
    _report_metrics(scores, "year_month", [latest_month], output / "metrics")
    return scores.drop("year_month")


def train_long_classifier(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Train and save a three-month classifier on past verdicts, and score the held-out latest month.

    Saves the random forest, with its feature names and scaling parameters, to ``output/model`` and its
    held-out metrics to ``output/metrics``. Returns one row per pair in the latest month. ``label`` is the
    pair's verdict, if any, and is not used in training.
    """
    return _train_and_score(
        Tables.at(spark, folder), Output.at(spark, output, "long-classifier"), lag=2
    )


def train_short_classifier(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Train and save a one-month classifier on past verdicts, and score the held-out latest month.

    Same as ``train_long_classifier``, but uses the features from ``features_short``, so months with no
    history can also be used for training.
    """
    return _train_and_score(
        Tables.at(spark, folder), Output.at(spark, output, "short-classifier"), lag=0
    )


def retrained_casework(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Train a three-month classifier and use it to build historical scores, the queue, transcripts and thresholds.

    Writes the model and the results of ``backfill_monthly_scores``, ``review_queue_evidence``, ``case_transcripts``
    and ``threshold_sweep`` under ``output``; the features are built only once. Returns one row per scored
    pair-month, with its verdict as ``label``. Rows for the latest month also include ``transcript_lines``
    and, if the pair is queued, ``queue_position`` and ``evidence_txn_ids``.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "retrained")
    classifier, latest_month = _train(tables, target, LONG_LAG)
    scores, queue, transcripts, _ = run_concurrently(
        spark,
        lambda: backfill_monthly_scores(
            spark,
            tables,
            (target / "scores").path,
            get_available_months(tables),
            classifier,
        ),
        lambda: review_queue_evidence(
            spark, tables, (target / "queue").path, classifier=classifier
        ),
        lambda: case_transcripts(
            spark, tables, (target / "transcripts").path, classifier
        ),
        lambda: (target / "thresholds").write(
            threshold_sweep(spark, tables, classifier)
        ),
    )
    log.info(
        f"workload, precision and recall per threshold are in {target.path}/thresholds"
    )
    return with_case_details(
        with_label(scores, tables.verdicts, "left"), queue, transcripts, latest_month
    )


def cross_validate_classifier(
    spark: SparkSession, folder: Source, output: str | None = None, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores to evaluate the classifier on unseen senders, and write per-fold metrics.

    Returns one row per labeled pair-month. All rows for a sender share a ``fold`` and are scored by a
    one-month random forest trained on the other folds.
    """
    examples = _build_one_month_examples(Tables.at(spark, folder))
    scores = checkpoint(training.out_of_fold_scores(examples, feature_names(0), folds))
    _report_metrics(
        scores, "fold", list(range(folds)), Output.at(spark, output, "fold-metrics")
    )
    return scores


def refit_model_weights(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Refit the one-month logistic model on the user's verdicts, and save it for the scoring jobs.

    Returns one row per feature, plus ``<bias>``, with its weight. ``objective`` is the mean log loss over
    the ``examples`` (all labeled pair-months) plus a small L2 penalty.
    """
    fit_result = training.fit_logistic(
        _build_one_month_examples(Tables.at(spark, folder)), feature_names(0)
    )
    weights = Output.at(spark, output, "model-weights").write(
        fit_result.model.to_table(spark, "short")
    )
    return weights.select(
        "feature",
        "weight",
        lit(fit_result.examples).cast("long").alias("examples"),
        lit(fit_result.objective).alias("objective"),
    )


def train_toxicity_model(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Train and save toxicity weights on labeled messages, and score the held-out set with the saved model.

    The saved table has the ``token_weights`` schema; wrap it in a ``TokenWeightModel`` to use it in
    any job. Returns one row per held-out message with its seven scores.
    """
    tables = Tables.at(spark, folder)
    weights = text_training.train_toxicity_weights(
        tables.messages.where("NOT held_out"), tables.text_models.splitter
    )
    model = TokenWeightModel(
        Output.at(spark, output, "toxicity-weights").write(weights)
    )
    held_out = tables.messages.where("held_out").select("message_id", "tx_description")
    return with_signals(
        held_out, replace(tables.text_models, toxicity=model), [SignalFamily.TOXICITY]
    )


def train_emotion_model(
    spark: SparkSession, folder: Source, output: str | None = None, passes: int = 12
) -> DataFrame:
    """Train and save emotion weights on labeled messages, and classify the held-out set with the saved model.

    Fits a softmax model on all words for ``passes`` epochs and saves it with the ``token_weights``
    schema. Returns one row per held-out message with its annotated emotion, if any, and the
    predicted emotion.
    """
    tables = Tables.at(spark, folder)
    examples = tables.messages.where("NOT held_out")
    weights = text_training.train_emotion_weights(
        examples, tables.text_models.splitter, passes
    )
    model = TokenWeightModel(Output.at(spark, output, "emotion-weights").write(weights))
    return predict_emotions(
        tables.messages.where("held_out"), replace(tables.text_models, emotion=model)
    )


def _split_history_and_latest(tables: Tables) -> tuple[DataFrame, DataFrame]:
    latest_month = Request(lag=0).resolve(get_available_months(tables)).year_month
    scaled = get_scaled_pair_months(tables)
    return scaled.where(col("year_month") < latest_month), scaled.where(
        col("year_month") == latest_month
    )


def relationship_clusters(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Cluster the latest month's pairs by behaviour, and write each cluster's size and feature means.

    Runs k-means with up to eight clusters on the 20 features used for lags. A large ``squared_distance``
    indicates a pair that is far from its cluster's centroid.
    """
    _, latest_features = _split_history_and_latest(Tables.at(spark, folder))
    assignments, profiles = unsupervised.cluster_pairs(latest_features)
    Output.at(spark, output, "clusters").write(profiles)
    return assignments


def relationship_anomalies(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute an anomaly score for each pair in the latest month, relative to all earlier months.

    ``anomaly_score`` is the squared Mahalanobis distance from the distribution of all earlier pair-months,
    over the 20 features used for lags. It needs no verdicts, so it can rank the initial review queue.
    """
    return unsupervised.compute_anomaly_scores(
        *_split_history_and_latest(Tables.at(spark, folder))
    )
