"""High-level API for building features from payments and ranking sender-receiver pairs."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from memowatch.columns import (
    LAGGED_FEATURES,
    MONTHLY_FEATURES,
    PAIR_KEYS,
    REQUIRED_COLUMNS,
    feature_names,
)
from memowatch.errors import EmptyPeriodError, MemowatchError, require_columns
from memowatch.functions.amounts import finite_or_null
from memowatch.models.classifiers import Classifier
from memowatch.models.loading import load_classifier
from memowatch.models.text_models import TextModels
from memowatch.models.training import scale_of
from memowatch.operators.features import build_feature_table, build_period_features
from memowatch.operators.periods import (
    Period,
    Request,
    list_months,
    count_payments_by_month,
)
from memowatch.operators.prepare import (
    normalize_payments,
    filter_by_date_range,
    filter_by_month_range,
    usable_deliveries,
)
from memowatch.operators.relationships import PairMonths, pair_months
from memowatch.operators.scaling import Scale, min_max_scale_columns, fit_and_scale
from memowatch.operators.scoring import probabilities, sort_by_score, require_inputs
from memowatch.session import checkpoint
from memowatch.sources import csv_files
from memowatch.sources.single_file import require_file_path
from memowatch.sources.storage import Folder, Output

DEFAULT_REQUEST = Request()


def transform(
    payments: DataFrame,
    score_month: int | None = None,
    score_year: int | None = None,
    lag: int = 2,
    *,
    models: TextModels,
    carried: Sequence[str] = LAGGED_FEATURES,
    extra: Sequence[str] = (),
    replies: bool = True,
    scale: Scale | None = None,
    audit: bool = True,
    compat: bool = False,
) -> DataFrame:
    """Build a feature table with one row per sender-receiver pair active in the scoring month.

    Args:
        payments: must contain ``tx_description``, ``sender_id``, ``receiver_id``, ``tx_date`` and
            ``amount``. Rows are deduplicated by ``txn_id``; other columns are ignored unless in ``extra``.
        score_month: the month to score, 1 to 12. Defaults to the latest month.
        score_year: the year to score. Defaults to the latest year with data for that month.
        lag: the number of lag months to include. The output has ``62 + 20 * lag`` columns.
        models: the text models.
        carried: the features to also include for the reverse pair and each lag month.
        extra: additional numeric columns. Each adds a ``<name>_mean`` feature, with nulls treated as 0.
            These are scaled over the processed months and have no reciprocal or lagged versions.
        replies: whether to add reciprocal features (those of the reverse pair).
        scale: precomputed min-max statistics. If set, only the scoring and lag months are processed;
            otherwise, features are scaled over all months in the input.
        audit: if ``scale`` is set, whether to still count payments in all other months and warn about them.
        compat: reproduce the values that legacy classifiers were trained on: reciprocal features copy the
            pair's own features, both digit flags are constant, and non-ASCII text is decoded as Latin-1.

    Raises:
        MissingColumnsError: a required or requested column is missing.
        EmptyPeriodError: the scoring month or a lag month has no payments.
    """
    request = Request(score_month, score_year, lag)
    require_columns(MONTHLY_FEATURES, carried, "the monthly features")
    require_columns(payments.columns, [*REQUIRED_COLUMNS, *extra], "the payments")
    if conflicts := [
        name for name in extra if f"{name}_mean" in feature_names(lag, carried)
    ]:
        raise MemowatchError(f"there already is a mean of {', '.join(conflicts)}")
    # Extra column names may collide with signal columns or need quoting, so use aliases and restore them at the end.
    aliases = {f"extra_{i}": name for i, name in enumerate(dict.fromkeys(extra))}
    extra_cols = [
        zeroifnull(finite_or_null(_quoted_col(name).cast("double"))).alias(alias)
        for alias, name in aliases.items()
    ]
    valid_df = usable_deliveries(
        normalize_payments(payments, keep=list(map(_quoted_col, aliases.values()))),
        extra_cols,
    )
    if scale is not None:
        valid_df = _filter_requested_months(valid_df, request, audit)

    monthly = PairMonths(valid_df, models, compat, list(aliases))
    period = request.resolve(monthly.months)
    unscaled_df = checkpoint(monthly.features())
    if aliases:
        unscaled_df = min_max_scale_columns(
            unscaled_df, [f"{alias}_mean" for alias in aliases]
        )
    features_df = build_period_features(
        unscaled_df, period, carried, scale, compat, replies
    ).table
    renames = {f"{alias}_mean": f"{name}_mean" for alias, name in aliases.items()}
    return (
        features_df.toDF(*(renames.get(name, name) for name in features_df.columns))
        if renames
        else features_df
    )


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _filter_requested_months(df: DataFrame, request: Request, audit: bool) -> DataFrame:
    """Filter to the scoring and lag months.

    If ``audit`` is off and the request specifies both month and year, no other months are scanned.
    """
    if audit:
        monthly_counts = count_payments_by_month(df)
        period = request.resolve(monthly_counts)
        period.warn_of_payments_outside(monthly_counts)
    elif request.score_month and request.score_year:
        period = Period(request.score_year * 100 + request.score_month, request.lag)
    else:
        period = request.resolve(list_months(df))
    return filter_by_month_range(df, period.first_month, period.year_month)


def score(
    features: DataFrame, model: Classifier | str, keep: Sequence[str] = tuple(PAIR_KEYS)
) -> DataFrame:
    """Score a feature table and sort it by descending abuse probability.

    ``model`` is a classifier or a path to one. Raises ``MissingColumnsError`` listing any model inputs
    missing from the table.
    """
    classifier = (
        load_classifier(features.sparkSession, model)
        if isinstance(model, str)
        else model
    )
    return sort_by_score(probabilities(features, classifier, keep))


def score_payments(
    payments: DataFrame,
    models: TextModels,
    classifier: Classifier,
    request: Request = DEFAULT_REQUEST,
    *,
    scale: Scale | None = None,
    compat: bool = False,
) -> DataFrame:
    """Run :func:`transform` and :func:`score`, validating the model's inputs before processing any text.

    A classifier trained with this library uses its training-time scaling statistics unless ``scale``
    overrides them.
    """
    require_inputs(classifier, feature_names(request.lag))
    scale = scale or scale_of(classifier)
    return score(
        transform(
            payments, **asdict(request), models=models, scale=scale, compat=compat
        ),
        classifier,
    )


def score_csv(
    spark: SparkSession,
    source: str,
    output: str,
    models: TextModels,
    classifier: Classifier,
    request: Request = DEFAULT_REQUEST,
    layout: csv_files.CsvLayout = csv_files.DEFAULT_LAYOUT,
    one_file: bool = False,
    **options,
) -> DataFrame:
    """Score a payments CSV, write the ranked pairs as CSV, and return the written ranking.

    ``output`` is a directory of part files, or a single file path if ``one_file`` is set. ``options`` are
    passed to :func:`score_payments`.
    """
    if one_file:
        require_file_path(Folder(spark, output))
    ranking_df = score_payments(
        csv_files.read_payments_csv(spark, source, layout),
        models,
        classifier,
        request,
        **options,
    )
    if one_file:
        return csv_files.export_ranking_file(ranking_df, str(output))
    return csv_files.export_ranking(ranking_df, Output(spark, output))


def score_span(
    payments: DataFrame,
    start: date | str,
    end: date | str,
    *,
    models: TextModels,
    classifier: Classifier,
) -> DataFrame:
    """Rank pairs using payments from ``start`` (inclusive) to ``end`` (exclusive), aggregated as a single month."""
    require_inputs(classifier, feature_names(lag=0))
    valid_df = usable_deliveries(
        filter_by_date_range(normalize_payments(payments), start, end)
    )
    months = list_months(valid_df)
    if not months:
        raise EmptyPeriodError(f"no payments from {start} to {end}")
    unscaled_df = checkpoint(
        pair_months(valid_df.withColumn("year_month", lit(months[0])), models)
    )
    scaled_df = fit_and_scale(unscaled_df.withColumn("payments", col("num_trans_sum")))
    return score(
        build_feature_table(scaled_df, None, lag=0),
        classifier,
        [*PAIR_KEYS, "payments"],
    )
