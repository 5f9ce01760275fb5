"""Inputs shared across jobs: scored payments, monthly pair features and scores from the stored models.

Processing every description is the most expensive step. It is skipped if ``Tables`` points to a precomputed result.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from memowatch.columns import PAIR_MONTH_KEYS, feature_names
from memowatch.errors import MemowatchError
from memowatch.models.classifiers import Classifier
from memowatch.models.training import scale_of
from memowatch.operators.features import (
    Features,
    build_feature_table,
    build_period_features,
)
from memowatch.operators.periods import (
    Period,
    Request,
    list_months,
    get_scorable_months,
)
from memowatch.operators.relationships import PairMonths, summarise
from memowatch.operators.scaling import Scale, fit_and_scale
from memowatch.operators.scoring import probabilities, require_inputs
from memowatch.operators.signals import (
    SignalFamily,
    select_hostility_columns,
    with_hostility,
)
from memowatch.operators.verdicts import with_label
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.buckets import read_bucketed
from memowatch.sources.storage import Output
from memowatch.sources.tables import Tables
from memowatch.stores.enriched import EnrichedPayments

log = logging.getLogger(__name__)

STORED_MODELS = ["long", "short"]
LONG_LAG = 2


def scored_payments(tables: Tables, *extra_families: SignalFamily) -> DataFrame:
    """Return valid, deduplicated payments with toxicity scores, ``extra_families`` signals and the ``hostile`` flag."""
    enriched = _load_stored_signals(tables)
    if enriched is None:
        return with_hostility(tables.deliveries, tables.text_models, *extra_families)
    return select_hostility_columns(enriched)


def aggregate_pair_months(tables: Tables) -> DataFrame:
    """Recompute the unscaled features for every pair-month."""
    enriched = _load_stored_signals(tables)
    if enriched is None:
        return _get_pair_months_from_payments(tables).features()
    return summarise(enriched, unique=True)


def get_unscaled_pair_months(tables: Tables, read_once: bool = False) -> DataFrame:
    """Return the unscaled features for every pair-month, materialized for reuse unless ``read_once`` is set.

    When read from a bucketed table, the result also includes the bucket key columns (the two accounts).
    """
    stored = _load_stored_pair_months(tables)
    if stored is not None:
        return stored
    if read_once:
        return aggregate_pair_months(tables)
    return tables.remembered(
        "unscaled months", lambda: checkpoint(aggregate_pair_months(tables))
    )


def get_scaled_pair_months(tables: Tables) -> DataFrame:
    """Return the features for every pair-month, with scaling fitted on all months."""
    return fit_and_scale(get_unscaled_pair_months(tables))


def get_available_months(tables: Tables) -> list[int]:
    """Return the months in :func:`get_unscaled_pair_months` without computing its features."""
    stored = _load_stored_pair_months(tables)
    if stored is None:
        stored = _load_stored_signals(tables)
    return (
        _get_pair_months_from_payments(tables).months
        if stored is None
        else list_months(stored)
    )


def build_features_for_request(
    tables: Tables, request: Request, *classifiers: Classifier
) -> Features:
    """Validate the requested months and the classifiers' inputs, then build the feature table for ``request``.

    Uses the training-time scaling parameters of the first classifier that provides them, if any.
    """
    for classifier in classifiers:
        require_inputs(classifier, feature_names(request.lag))
    period = request.resolve(get_available_months(tables))
    return build_period_features(
        get_unscaled_pair_months(tables),
        period,
        scale=next(filter(None, map(scale_of, classifiers)), None),
    )


def build_latest_features(tables: Tables, *classifiers: Classifier | str) -> Features:
    """Build the latest month's three-month features, a superset of the one-month features."""
    return build_features_for_request(
        tables, Request(lag=LONG_LAG), *map(tables.classifier, classifiers)
    )


def latest_scores(
    tables: Tables, classifier: Classifier | str
) -> tuple[DataFrame, Period]:
    """Return the latest month's unsorted scores and the three-month period they cover."""
    classifier = tables.classifier(classifier)
    features = build_latest_features(tables, classifier)
    return probabilities(features.table, classifier, PAIR_MONTH_KEYS), features.period


def score_latest_month_by_model(tables: Tables) -> list[DataFrame]:
    """Score the latest month with each stored model, adding a ``model_name`` column to each result."""
    features = build_latest_features(tables, *STORED_MODELS).table

    def score_with_model(name: str) -> DataFrame:
        return probabilities(
            features, tables.classifier(name), PAIR_MONTH_KEYS
        ).withColumn("model_name", lit(name))

    return run_concurrently(
        tables.spark, *(partial(score_with_model, name) for name in STORED_MODELS)
    )


def get_months_with_history(tables: Tables) -> list[int]:
    """Return the months that the three-month model can score, and log a warning listing any skipped months."""
    available_months = get_available_months(tables)
    scorable_months = get_scorable_months(available_months, LONG_LAG)
    if skipped_months := [
        str(month) for month in available_months if month not in scorable_months
    ]:
        log.warning(
            f"skipping {', '.join(skipped_months)}: the two months before must have payments"
        )
    return scorable_months


def build_monthly_features(
    tables: Tables, months: Sequence[int] | None, lag: int, scale: Scale | None = None
) -> DataFrame:
    """Build the feature table for ``months`` (None for all), using ``scale`` or else scaling fitted on all months."""
    scaled = (
        scale.apply(get_unscaled_pair_months(tables))
        if scale
        else get_scaled_pair_months(tables)
    )
    return build_feature_table(
        scaled, months, lag, row_count=_count_pair_months(tables)
    )


def attach_labels(tables: Tables, features: DataFrame, how: str = "inner") -> DataFrame:
    """Join verdicts as ``label`` to a feature table built from ``tables``. A left join keeps unlabeled rows."""
    return with_label(features, tables.verdicts, how, _count_pair_months(tables))


def compute_monthly_scores(
    tables: Tables, classifier: Classifier | str, months: Sequence[int] | None = None
) -> DataFrame:
    """Compute three-month scores for ``months`` with shared scaling; defaults to every month with enough history."""
    classifier = tables.classifier(classifier)
    require_inputs(classifier, feature_names(LONG_LAG))
    months = get_months_with_history(tables) if months is None else months
    features = build_monthly_features(tables, months, LONG_LAG, scale_of(classifier))
    return probabilities(features, classifier, PAIR_MONTH_KEYS).drop(
        "probability_non_abuse"
    )


def _count_pair_months(tables: Tables) -> int:
    return tables.remembered(
        "pair-month count", lambda: get_unscaled_pair_months(tables).count()
    )


def _get_pair_months_from_payments(tables: Tables) -> PairMonths:
    return tables.remembered(
        "months", lambda: PairMonths(tables.deliveries, tables.text_models)
    )


def _load_stored_signals(tables: Tables) -> DataFrame | None:
    if not tables.enriched:
        return None
    store = EnrichedPayments(Output(tables.spark, tables.enriched), tables.text_models)
    if (enriched := store.read()) is None:
        raise MemowatchError(f"nothing has been written to {tables.enriched}")
    tables.require_origin(store.origin)
    return enriched


def _load_stored_pair_months(tables: Tables) -> DataFrame | None:
    if not tables.pair_months:
        return None
    store = Output(tables.spark, tables.pair_months)
    tables.require_origin(store)
    return tables.remembered(store.current(), partial(read_bucketed, store))
