"""Evaluate the stored models against verdicts and human ratings. Ratios with a zero denominator are null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from memowatch.columns import PAIR_KEYS
from memowatch.models.classifiers import Classifier
from memowatch.operators import evaluation, ratings
from memowatch.operators.periods import Request, get_scorable_months
from memowatch.operators.scoring import check_model_inputs, sort_by_score
from memowatch.operators.verdicts import with_label
from memowatch.plans import shared
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables


def model_input_check(spark: SparkSession, folder: Source) -> DataFrame:
    """Check each stored model's lag compatibility and report missing inputs before an expensive run.

    Returns one row per model in ``model_weights`` and lag (0 and 2). Does not read any payments.
    """
    return check_model_inputs(Tables.at(spark, folder).read("model_weights"))


def classifier_metrics(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute precision, recall, F1, AUC-PR and ROC AUC for both stored models on the latest month's verdicts.

    The first three use the alert threshold; both AUCs are exact and threshold-independent. Suspicious pairs
    are reviewed more often, so the metrics are subject to selection bias and describe only labelled pairs.
    """
    tables = Tables.at(spark, folder)
    long_scores, short_scores = shared.score_latest_month_by_model(tables)
    labelled_scores = with_label(
        long_scores.union(short_scores), tables.verdicts
    ).withColumnRenamed("probability_abuse", "score")
    return evaluation.compute_binary_metrics(
        labelled_scores, "model_name", shared.STORED_MODELS
    ).selectExpr(
        "model_name",
        f"{' + '.join(evaluation.OUTCOME_COLUMNS)} AS reviewed",
        "true_positives + false_negatives AS confirmed",
        *evaluation.METRICS,
    )


def threshold_sweep(
    spark: SparkSession, folder: Source, classifier: Classifier | str = "long"
) -> DataFrame:
    """Compute the three-month model's alert volume, precision and recall at each alert threshold.

    Returns one row per integer percentage from 0 to 99. ``alerts`` counts all pairs in the latest month
    at or above the threshold; the other columns count only pairs with a verdict.
    """
    tables = Tables.at(spark, folder)
    scores, _ = shared.latest_scores(tables, classifier)
    return evaluation.sweep_thresholds(with_label(scores, tables.verdicts, "left"))


def calibrate_scores(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Fit and write a calibration mapping from scores to the observed abuse rate among labelled pairs.

    Each row is a one-percent bin of the three-month model's scores across all months. Isotonic regression
    makes the rates non-decreasing in the score. Use ``calibrated_scores`` to apply the mapping.
    """
    tables = Tables.at(spark, folder)
    mapping = evaluation.calibration(
        with_label(shared.compute_monthly_scores(tables, classifier), tables.verdicts)
    )
    return Output.at(spark, output, "calibration").write(mapping)


def calibrated_scores(
    spark: SparkSession,
    folder: Source,
    calibration: str | None = None,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Rank the latest month's pairs and add the calibrated probability that a review confirms abuse.

    ``calibration`` is the output path of ``calibrate_scores``. If omitted, the mapping is fitted on
    verdicts from earlier months; ``calibrated_probability`` is null if there are none.
    """
    tables = Tables.at(spark, folder)
    if calibration:
        latest_month_scores, _ = shared.latest_scores(tables, classifier)
        mapping = Output(spark, calibration).read()
    else:
        available_months = shared.get_available_months(tables)
        is_latest = (
            col("year_month")
            == Request(lag=shared.LONG_LAG).resolve(available_months).year_month
        )
        scores = shared.compute_monthly_scores(
            tables, classifier, get_scorable_months(available_months, shared.LONG_LAG)
        )
        latest_month_scores = scores.where(is_latest)
        mapping = evaluation.calibration(
            with_label(scores.where(~is_latest), tables.verdicts)
        )
    return sort_by_score(
        evaluation.with_calibrated_probability(
            latest_month_scores.select(*PAIR_KEYS, "probability_abuse"), mapping
        )
    )


def feature_importance(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute feature importance for the three-month model by mean ablation.

    ``importance`` is the increase in mean log loss on the latest month's labelled pairs when the feature
    is replaced by its mean. A negative value means that the feature degrades the model's predictions.
    """
    tables = Tables.at(spark, folder)
    labelled_features = shared.attach_labels(
        tables, shared.build_latest_features(tables, "long").table
    )
    return evaluation.compute_feature_importance(
        labelled_features, tables.classifier("long")
    )


def feature_drift(spark: SparkSession, folder: Source) -> DataFrame:
    """Measure month-over-month drift in each feature's distribution.

    ``stability_index`` is the population stability index (PSI) over ten equal-width bins of the scaled
    feature. It is 0 when there is no drift; values above 0.25 are a common trigger for retraining.
    """
    return evaluation.compute_feature_drift(
        shared.get_scaled_pair_months(Tables.at(spark, folder))
    )


def toxicity_scorer_check(spark: SparkSession, folder: Source) -> DataFrame:
    """Evaluate the stored toxicity model against human ratings.

    Returns one row per class with confusion counts at a 0.5 threshold and ROC AUC over all rated messages.
    """
    tables = Tables.at(spark, folder)
    return ratings.evaluate_toxicity_model(tables.messages, tables.text_models)


def emotion_confusion(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the stored emotion model's confusion matrix against human ratings.

    All 49 cells are included. ``share`` is the cell's fraction of the messages with that rating.
    """
    tables = Tables.at(spark, folder)
    rated_messages = tables.messages.where("rated_emotion IS NOT NULL")
    return evaluation.compute_confusion_matrix(
        ratings.predict_emotions(rated_messages, tables.text_models)
    )
