"""Model evaluation against human labels, and feature drift monitoring."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    struct,
)

from memowatch.columns import EMOTIONS, MONTHLY_FEATURES
from memowatch.functions.calendar import month_index
from memowatch.functions.fragments import (
    aggregate,
    truncate_score,
    double_literal,
    unit_bin,
)
from memowatch.models.classifiers import LogisticModel
from memowatch.models.linear_algebra import build_input_array
from memowatch.operators.ordered import before, with_running_aggregates
from memowatch.operators.scoring import select_model_inputs
from memowatch.operators.signals import ALERT_THRESHOLD
from memowatch.session import checkpoint, create_local_dataframe

OUTCOME_COLUMNS = [
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
]
PRECISION_SQL = (
    "try_divide(true_positives, true_positives + false_positives) AS precision"
)
RECALL_SQL = "try_divide(true_positives, true_positives + false_negatives) AS recall"
METRICS = ["precision", "recall", "f1", "auc_pr", "roc_auc"]
CALIBRATION_BINS = 100


def compute_binary_metrics(
    predictions: DataFrame, key: str, groups: Sequence
) -> DataFrame:
    """Compute exact metrics for each of ``groups`` from rows of ``key``, ``score`` and a 0/1 ``label``.

    PR AUC and ROC AUC use cumulative counts over the distinct scores, which avoids pairwise comparisons.
    A metric whose denominator is zero is null.
    """
    histogram = predictions.groupBy(
        key, expr(f"{truncate_score('score')} AS score")
    ).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    running_counts = {
        "positives_above": before("sum", "positives"),
        "all_above": before("sum", "positives + negatives"),
    }
    precision_at_score = (
        "(positives_above + positives) / (all_above + positives + negatives)"
    )
    metrics = (
        with_running_aggregates(
            checkpoint(histogram), [key], [desc("score")], running_counts
        )
        .withColumn("alert", col("score") >= ALERT_THRESHOLD)
        .groupBy(key)
        .agg(
            expr("sum(IF(alert, positives, 0)) AS true_positives"),
            expr("sum(IF(alert, negatives, 0)) AS false_positives"),
            expr("sum(IF(alert, 0, positives)) AS false_negatives"),
            expr("sum(IF(alert, 0, negatives)) AS true_negatives"),
            expr(
                f"try_divide(sum(positives * ({precision_at_score})), sum(positives)) AS auc_pr"
            ),
            expr("""try_divide(sum(negatives * (positives_above + positives / 2)),
                              double(sum(positives)) * sum(negatives)) AS roc_auc"""),
        )
    )
    all_groups = create_local_dataframe(
        predictions.sparkSession, zip(groups), f"{key} {dict(predictions.dtypes)[key]}"
    )
    f1 = "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1"
    return (
        all_groups.join(metrics, key, "left")
        .fillna(0, OUTCOME_COLUMNS)
        .selectExpr("*", PRECISION_SQL, RECALL_SQL, f1)
    )


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute alert count, precision and recall at each whole-percent threshold; ``label`` is null if undecided."""
    # Floating-point error can push 100 * p across an integer, so compare p with the nearest threshold directly.
    nearest_percent = "int(rint(100 * probability_abuse))"
    max_threshold = f"least({nearest_percent} - int(probability_abuse < {nearest_percent} / 100), 99) AS threshold_percent"
    thresholds = scores.sparkSession.range(100, numPartitions=1).selectExpr(
        "int(id) AS threshold_percent"
    )
    threshold_counts = (
        scores.selectExpr(max_threshold, "probability_abuse", "label")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_percent")
        .agg(
            expr("count(probability_abuse) AS pairs"),
            expr("count_if(label = 1) AS confirmed"),
            expr("count_if(label = 0) AS cleared"),
        )
    )
    global_window = Window.partitionBy(lit(0))
    running_window = global_window.orderBy(desc("threshold_percent"))
    return threshold_counts.select(
        "threshold_percent",
        F.sum("pairs").over(running_window).alias("alerts"),
        F.sum("confirmed").over(running_window).alias("true_positives"),
        F.sum("cleared").over(running_window).alias("false_positives"),
        (
            F.sum("confirmed").over(global_window)
            - F.sum("confirmed").over(running_window)
        ).alias("false_negatives"),
    ).selectExpr("*", PRECISION_SQL, RECALL_SQL)


def calibration(labelled: DataFrame) -> DataFrame:
    """Fit an isotonic regression to the fraction of confirmed cases in each one-percent score bin."""
    bins = checkpoint(
        labelled.groupBy(
            expr(f"{unit_bin('probability_abuse', CALIBRATION_BINS)} AS score_bin")
        ).agg(
            expr("count(*) AS reviewed"),
            expr("count_if(label = 1) AS confirmed"),
            expr("avg(label) AS share"),
        )
    )
    if bins.isEmpty():
        return bins.withColumnRenamed("share", "calibrated_probability")
    assembled = VectorAssembler(
        inputCols=["score_bin"], outputCol="features"
    ).transform(bins)
    model = IsotonicRegression(
        labelCol="share", weightCol="reviewed", predictionCol="calibrated_probability"
    ).fit(assembled)
    return model.transform(assembled).drop("features", "share")


def with_calibrated_probability(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a mapping from :func:`calibration`, forward-filling missing bins from the nearest lower bin.

    Scores below the first bin get the mapping's minimum value. An empty mapping yields nulls.
    """
    fitted_by_bin = dict(
        mapping.select("score_bin", "calibrated_probability").collect()
    )
    probability = min(fitted_by_bin.values(), default=None)
    probabilities = []
    for score_bin in range(CALIBRATION_BINS):
        probability = fitted_by_bin.get(score_bin, probability)
        probabilities.append(probability)
    lookup = lit(probabilities).cast("array<double>")
    return scores.withColumn(
        "calibrated_probability",
        lookup[expr(unit_bin("probability_abuse", CALIBRATION_BINS))],
    )


def compute_feature_importance(labelled: DataFrame, model: LogisticModel) -> DataFrame:
    """Compute the increase in mean log loss when each feature is replaced by its mean."""
    values = build_input_array(model.inputs).alias("values")
    logit = expr(model.logit).alias("logit")
    examples = checkpoint(
        select_model_inputs(labelled, model, ["label"]).select("label", logit, values)
    )
    exploded = examples.selectExpr(
        "label", "logit", "posexplode(values) AS (index, value)"
    )
    means = exploded.groupBy("index").agg(avg("value").alias("mean"))
    weights = create_local_dataframe(
        labelled.sparkSession,
        [(index, *entry) for index, entry in enumerate(model.weights.items())],
        "index int, feature string, weight double",
    )

    def mean_log_loss_sql(logit_sql: str) -> str:
        margin = f"((1 - 2 * label) * ({logit_sql}))"
        return f"avg(greatest({margin}, 0) + log1p(exp(-abs({margin}))))"

    return (
        # The broadcast side has only one row per model input.
        exploded.join(broadcast(means.join(weights, "index")), "index")
        .groupBy("feature")
        .agg(
            expr(f"{mean_log_loss_sql('logit')} AS baseline_loss"),
            expr(
                f"{mean_log_loss_sql('logit + weight * (mean - value)')} AS loss_without"
            ),
        )
        .selectExpr("*", "loss_without - baseline_loss AS importance")
    )


def compute_feature_drift(scaled: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the previous calendar month."""
    # The epsilon stops rounding error from putting a value on a bin edge into the bin below.
    bins_sql = ", ".join(
        f"least(int({num_bins} * {name} + {double_literal(1e-6)}), {num_bins - 1})"
        for name in MONTHLY_FEATURES
    )
    binned = scaled.selectExpr(
        "year_month", f"posexplode(array({bins_sql})) AS (index, bin)"
    )
    counts = binned.groupBy("index", "year_month", "bin").count()
    shares_sql = ", ".join(
        f"(sum(IF(bin = {i}, count, 0)) + 1) / (sum(count) + {num_bins})"
        for i in range(num_bins)
    )
    distributions = aggregate(
        counts,
        ["index", "year_month"],
        {"pairs": "sum(count)", "shares": f"array({shares_sql})"},
    )
    previous_month_window = (
        Window.partitionBy("index")
        .orderBy(month_index(col("year_month")))
        .rangeBetween(-1, -1)
    )
    return (
        distributions.withColumn(
            "previous", first(struct("pairs", "shares")).over(previous_month_window)
        )
        .where("previous IS NOT NULL")
        .withColumn("feature", lit(MONTHLY_FEATURES)[col("index")])
        .selectExpr(
            "feature",
            "year_month",
            "pairs",
            "previous.pairs AS previous_pairs",
            """aggregate(zip_with(shares, previous.shares, (p, q) -> (p - q) * ln(p / q)), 0D, (a, b) -> a + b)
               AS stability_index""",
        )
    )


def compute_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Return counts and row-normalised shares for all 49 ``rated_emotion`` and ``predicted_emotion`` combinations."""
    keys = ["rated_emotion", "predicted_emotion"]
    grid = create_local_dataframe(
        labelled.sparkSession,
        product(EMOTIONS, repeat=2),
        ", ".join(f"{c} string" for c in keys),
    )
    observed = labelled.groupBy(*keys).agg(count("*").alias("messages"))
    counts = grid.join(observed, keys, "left").fillna({"messages": 0})
    return counts.selectExpr(
        "*",
        "try_divide(messages, sum(messages) OVER (PARTITION BY rated_emotion)) AS share",
    )
