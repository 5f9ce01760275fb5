"""Backfill and incremental jobs that span multiple months or batches."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from memowatch.models.classifiers import Classifier
from memowatch.operators.casework import filter_flagged, estimate_score_cutoffs
from memowatch.operators.periods import list_months
from memowatch.operators.prepare import split_by_posting_time, usable_deliveries
from memowatch.operators.rescoring import compare_scores, score_as_of_and_current
from memowatch.plans.shared import compute_monthly_scores, get_months_with_history
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.storage import BatchTable, Output
from memowatch.sources.tables import Source, Tables
from memowatch.stores.cases import CaseStore
from memowatch.stores.description_scores import DescriptionScoreStore
from memowatch.stores.pair_months import PairMonthStore


def backfill_monthly_scores(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    redo: Sequence[int] = (),
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Backfill scores for every month with enough history, writing one batch per month.

    Returns one row per pair-month, scored by the three-month model. Months that are already stored are
    skipped unless listed in ``redo``, so an interrupted run can be safely retried.
    """
    tables = Tables.at(spark, folder)
    score_table = BatchTable(Output.at(spark, output, "monthly-scores"), folds=False)
    completed_months = set(score_table.batches()) - set(redo)
    pending_months = [
        month
        for month in get_months_with_history(tables)
        if month not in completed_months
    ]
    if not pending_months:
        return (
            score_table.read()
            if score_table.batches()
            else compute_monthly_scores(tables, classifier, pending_months)
        )
    scores = compute_monthly_scores(tables, classifier, pending_months)
    run_concurrently(
        spark,
        *(
            partial(score_table.write, month, scores.where(col("year_month") == month))
            for month in pending_months
        )
    )
    return score_table.read()


def approx_score_cutoffs(
    spark: SparkSession, folder: Source, classifier: Classifier | str = "long"
) -> DataFrame:
    """Estimate monthly score cutoffs for the top 0.1%, 1% and 10% of pairs, to match alerts to review capacity.

    Uses the same scores as ``backfill_monthly_scores``. ``pairs`` is exact, and each ``cutoff`` has a
    rank error of at most about 0.005% of the pair count.
    """
    return estimate_score_cutoffs(
        compute_monthly_scores(Tables.at(spark, folder), classifier)
    )


def merge_case_register(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    classifier: Classifier | str = "long",
) -> DataFrame:
    """Upsert each month's alerts and their verdicts into a case store with one case per pair.

    An alert is a flagged pair-month. A case's ``status`` is 'confirmed', 'cleared' or 'open' depending on
    the verdict for its latest alert, so a new alert reopens the case.
    """
    tables = Tables.at(spark, folder)
    case_store = CaseStore(Output.at(spark, output, "cases"))
    alerts = checkpoint(filter_flagged(compute_monthly_scores(tables, classifier)))
    verdicts = checkpoint(tables.verdicts)
    monthly_batches = [
        alerts.where(col("year_month") == month) for month in list_months(alerts)
    ]
    for alert_batch in monthly_batches or [alerts]:
        case_store.merge(alert_batch, verdicts)
    return case_store.read()


def upsert_relationship_months(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    cutoff: date | str = "2024-02-01",
) -> DataFrame:
    """Write the monthly pair features as of ``cutoff``, then upsert changes from payments posted since.

    The result matches ``relationship_months``, but the upsert recomputes only the pair-months affected by
    the later payments. ``merge_action`` is 'kept', 'updated' or 'inserted' for each row. For recurring
    incremental loads, call :meth:`PairMonthStore.merge` on each batch.
    """
    tables = Tables.at(spark, folder)
    store = PairMonthStore(
        Output.at(spark, output, "pair-month-store"), tables.text_models
    )
    for load_id, payments in enumerate(split_by_posting_time(tables.payments, cutoff)):
        store.merge(usable_deliveries(payments), load_id)
    return store.changes_since(load=1)


def description_score_cache(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    cutoff: date | str = "2024-02-01",
) -> DataFrame:
    """Cache text model results per description as of ``cutoff``, then incrementally add new descriptions.

    Returns one row per distinct description with its toxicity scores, emotion, payment count and first
    posting time. For recurring incremental loads, call :meth:`DescriptionScoreStore.merge` on each
    batch.
    """
    tables = Tables.at(spark, folder)
    store = DescriptionScoreStore(
        Output.at(spark, output, "description-scores"), tables.text_models
    )
    for payments in split_by_posting_time(tables.payments, cutoff):
        store.merge(payments)
    return store.read()


def rescore_after_late_payments(
    spark: SparkSession, folder: Source, output: str | None = None, month: int = 202401
) -> DataFrame:
    """Score a month as of month end and again with late-arriving payments, then write and compare both versions.

    Both runs use the one-month model and exclude later months. Changes to scaling or reply features can
    affect a pair's score even if it has no ``late_payments``. ``newly_flagged`` marks the pairs to add to
    the review queue.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "score-versions")
    as_of_scores, current_scores = score_as_of_and_current(
        tables.payments, tables.text_models, tables.classifier("short"), month
    )
    return compare_scores(
        (target / "version=1").write(as_of_scores),
        (target / "version=2").write(current_scores),
    )
