"""Monthly pair features and the feature tables built from them.

A feature table has one row per pair that is active in the scoring month. Each feature job writes the
flat schema produced by :func:`memowatch.transform` to ``output``, and returns the table with the
reply and lag columns packed into the ``copied_features`` array, sorted by column name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from memowatch.api import transform
from memowatch.columns import ACCOUNT_PAIR_KEYS
from memowatch.operators.aggressors import classify_aggressor_roles
from memowatch.operators.contact import build_activity_history
from memowatch.operators.features import pack_copied_features, pack_standard_features
from memowatch.operators.prepare import with_undirected_key
from memowatch.operators.relationships import compute_approx_quantiles
from memowatch.operators.scaling import Scale, with_emotion_rates
from memowatch.plans.shared import (
    aggregate_pair_months,
    get_available_months,
    get_scaled_pair_months,
    get_unscaled_pair_months,
)
from memowatch.session import run_concurrently
from memowatch.sources.buckets import BucketSpec, write_bucketed
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables


def relationship_months(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the 39 unscaled features for each sender, receiver and calendar month.

    ``memowatch.columns.MONTHLY_STATISTICS`` defines the aggregations for each signal. Medians and 75th
    percentiles are exact regardless of group size. The table is partitioned by month.

    If ``buckets`` is set, the table is also bucketed by account pair, so downstream jobs can look up replies and lag
    months without a shuffle, using one task per bucket. Allow about one bucket per 500,000 pairs in a month.
    """
    tables = Tables.at(spark, folder)
    pair_months, origin = run_concurrently(
        spark, lambda: aggregate_pair_months(tables), lambda: tables.origin
    )
    target = Output.at(spark, output, "pair-months")
    if not buckets:
        return target.write(pair_months, ["year_month"], origin=origin)
    bucket_spec = BucketSpec(ACCOUNT_PAIR_KEYS, buckets, partition_by="year_month")
    return write_bucketed(
        with_undirected_key(pair_months), target, bucket_spec, origin=origin
    ).drop(*ACCOUNT_PAIR_KEYS)


def primary_aggressors(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Classify the sender's role for each pair with at least one toxic month.

    A month is toxic if its ``toxicity_percentile`` is at least 0.5. ``role`` is 'one-sided', 'began', 'answered'
    or, if both sides started in the same month, 'mutual'. Columns ending in ``_back`` describe the reverse pair.
    If no stored pair-month table is configured, one is first written to ``output``, bucketed for downstream jobs.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "pair-months")
    if not tables.pair_months:
        relationship_months(
            spark,
            tables,
            target.path,
            buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        tables = Tables.at(spark, tables, pair_months=target.path)
    return classify_aggressor_roles(get_unscaled_pair_months(tables))


def emotion_rates(spark: SparkSession, folder: Source) -> DataFrame:
    """Return unscaled monthly pair features with emotion counts converted to fractions of the pair's payments.

    This is the last step before scaling and the easiest format for comparing pairs manually.
    """
    return with_emotion_rates(
        get_unscaled_pair_months(Tables.at(spark, folder), read_once=True)
    ).drop(*ACCOUNT_PAIR_KEYS)


def scaled_relationship_months(spark: SparkSession, folder: Source) -> DataFrame:
    """Return monthly pair features min-max scaled to [0, 1], with emotion counts converted to rates.

    Each feature's minimum and maximum are computed across all months; constant features are set
    to 0. ``joy_max`` is divided by the payment count but not scaled.
    """
    return get_scaled_pair_months(Tables.at(spark, folder)).drop(*ACCOUNT_PAIR_KEYS)


def scaling_statistics(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write each feature's minimum and maximum so that training and scoring use the same scaling.

    Returns one row per scaled feature. The latest month is excluded because it may be incomplete,
    so the result is empty if the data covers only one month.
    """
    tables = Tables.at(spark, folder)
    closed_pair_months = get_unscaled_pair_months(tables, read_once=True).where(
        col("year_month").isin(get_available_months(tables)[:-1])
    )
    return Output.at(spark, output, "scale").write(
        Scale.fit(closed_pair_months).to_table(spark)
    )


def relationship_history(spark: SparkSession, folder: Source) -> DataFrame:
    """Return unscaled activity metrics for each pair-month, its replies and the previous two months.

    The metrics are payment count, mean amount, median text length and active days. They are zero-filled
    where the reverse pair or a lag month has no activity. Does not require a text model.
    """
    return build_activity_history(Tables.at(spark, folder).deliveries)


def approx_relationship_quantiles(spark: SparkSession, folder: Source) -> DataFrame:
    """Approximate the main medians and percentiles for each pair-month using bounded memory.

    Each estimate is an observed value from the group, with a rank error of at most about 0.1% of the group size.
    """
    tables = Tables.at(spark, folder)
    return compute_approx_quantiles(tables.deliveries, tables.text_models)


def _run_feature_job(
    spark: SparkSession, folder: Source, output: str | None, **options
) -> DataFrame:
    tables = Tables.at(spark, folder)
    features = transform(tables.payments, models=tables.text_models, **options)
    return pack_copied_features(Output.at(spark, output, "features").write(features))


def features_long(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    toxicity_checkpoint: str | None = None,
    emotion_checkpoint: str | None = None,
) -> DataFrame:
    """Build the latest month's feature table with reply features and two lag months.

    The output table has 102 columns and is the input to three-month classifiers. The job fails if
    either lag month has no payments at all; individual pairs with no activity in a lag month are zero-filled.
    """
    tables = Tables.at(
        spark,
        folder,
        toxicity_checkpoint=toxicity_checkpoint,
        emotion_checkpoint=emotion_checkpoint,
    )
    return _run_feature_job(spark, tables, output, lag=2)


def features_short(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    toxicity_checkpoint: str | None = None,
    emotion_checkpoint: str | None = None,
) -> DataFrame:
    """Build the latest month's feature table with reply features and no lag months.

    The output table has 62 columns and is the input to one-month classifiers.
    """
    tables = Tables.at(
        spark,
        folder,
        toxicity_checkpoint=toxicity_checkpoint,
        emotion_checkpoint=emotion_checkpoint,
    )
    return _run_feature_job(spark, tables, output, lag=0)


def features_for_month(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    score_month: int = 1,
    score_year: int = 2024,
    lag: int = 3,
    toxicity_checkpoint: str | None = None,
    emotion_checkpoint: str | None = None,
) -> DataFrame:
    """Build the feature table for a given month with ``lag`` lag months.

    The output table has ``62 + 20 * lag`` columns. Scaling is fitted on all months, including later ones.
    """
    tables = Tables.at(
        spark,
        folder,
        toxicity_checkpoint=toxicity_checkpoint,
        emotion_checkpoint=emotion_checkpoint,
    )
    return _run_feature_job(
        spark, tables, output, score_month=score_month, score_year=score_year, lag=lag
    )


def features_compat(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Build a three-month feature table that reproduces the values legacy classifiers were trained on.

    The reply columns duplicate the pair's own features, the two digit flags are constant, and the toxicity
    and emotion models receive non-ASCII characters as UTF-8 bytes decoded as Latin-1.
    """
    return _run_feature_job(spark, folder, output, lag=2, compat=True)


def features_with_stored_scale(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    statistics: str | None = None,
) -> DataFrame:
    """Build features from only the latest month's payments, using the scaling statistics at ``statistics``.

    Suited to monthly runs because the cost does not grow with the history. Values outside the stored
    min/max range scale to outside [0, 1]. If ``statistics`` is omitted, ``scaling_statistics`` runs first.
    """
    scaling_stats = (
        Output(spark, statistics).read()
        if statistics
        else scaling_statistics(spark, folder)
    )
    return _run_feature_job(
        spark, folder, output, lag=0, scale=Scale.from_table(scaling_stats), audit=False
    )


def features_custom(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    extra: Sequence[str] = (),
    replies: bool = False,
    lag: int = 2,
) -> DataFrame:
    """Build a feature table with monthly means of the ``extra`` columns, omitting reply features by default.

    Each mean is scaled like the other features and named ``<column>_mean``. The returned DataFrame also
    packs the 39 standard features into ``own_features``.
    """
    tables = Tables.at(spark, folder)
    features = transform(
        tables.payments,
        lag=lag,
        models=tables.text_models,
        extra=extra,
        replies=replies,
    )
    stored_features = Output.at(spark, output, "features").write(features)
    return pack_standard_features(stored_features, [f"{name}_mean" for name in extra])
