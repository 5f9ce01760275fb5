"""Jobs that rank pairs by their probability of abuse.

Each ranking has one row per pair active in the scored period, with ``probability_non_abuse`` and
``probability_abuse``, sorted by the latter in descending order. No threshold is applied. Jobs fail before
processing any description if a required month is empty or the model references an unknown feature.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from memowatch.api import score, score_csv, score_payments, score_span
from memowatch.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.models.classifiers import TreeEnsemble
from memowatch.models.loading import load_classifier
from memowatch.operators.date_formats import CANDIDATE_FORMATS
from memowatch.operators.periods import Request
from memowatch.plans.shared import build_features_for_request
from memowatch.session import new_folder
from memowatch.sources.csv_files import CsvLayout, export_ranking
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables
from memowatch.stores.uploads import UploadStore


def _ranking(
    tables: Tables,
    model_name: str,
    request: Request,
    keep: Sequence[str] = tuple(PAIR_KEYS),
) -> DataFrame:
    classifier = tables.classifier(model_name)
    return score(
        build_features_for_request(tables, request, classifier).table, classifier, keep
    )


def abuse_scores_long(spark: SparkSession, folder: Source) -> DataFrame:
    """Rank the latest month's pairs for prolonged abuse, using the stored three-month model.

    The model ('long' in ``model_weights``) takes its input from ``features_long``, which covers the
    pair's scored month, the receiver's replies and the previous two months.
    """
    return _ranking(Tables.at(spark, folder), "long", Request(lag=2))


def abuse_scores_short(spark: SparkSession, folder: Source) -> DataFrame:
    """Rank the latest month's pairs for short-term abuse, using the stored one-month model.

    The model ('short' in ``model_weights``) takes its input from ``features_short``. It needs no
    history; earlier months, if present, only widen the range used for feature scaling.
    """
    return _ranking(Tables.at(spark, folder), "short", Request(lag=0))


def neural_abuse_scores(
    spark: SparkSession,
    folder: Source,
    toxicity_checkpoint: str = "toxicity",
    emotion_checkpoint: str = "emotion",
) -> DataFrame:
    """Rank the latest month's pairs like ``abuse_scores_long``, but with neural toxicity and emotion models.

    Each checkpoint is a name in ``text_checkpoints`` or a directory path. Each model runs once per distinct
    cleaned text. Long texts are split into consecutive windows, and the maximum logit is used.
    """
    tables = Tables.at(
        spark,
        folder,
        toxicity_checkpoint=toxicity_checkpoint,
        emotion_checkpoint=emotion_checkpoint,
    )
    return abuse_scores_long(spark, tables)


def abuse_scores_past_month(
    spark: SparkSession,
    folder: Source,
    score_month: int = 11,
    score_year: int | None = None,
) -> DataFrame:
    """Rank a past month's pairs with the one-month model; the year defaults to the latest with that month.

    ``year_month`` identifies the scored month. Scaling is still fitted on all months, including later ones.
    """
    return _ranking(
        Tables.at(spark, folder),
        "short",
        Request(score_month, score_year, lag=0),
        keep=PAIR_MONTH_KEYS,
    )


def score_date_range(
    spark: SparkSession,
    folder: Source,
    start: date | str = "2024-01-15",
    end: date | str = "2024-02-14",
) -> DataFrame:
    """Rank pairs over an arbitrary date range, to capture abuse that crosses a month boundary.

    Payments from ``start`` (inclusive) to ``end`` (exclusive) are aggregated, scaled and scored by the
    one-month model as if they were the only month. ``payments`` is the pair's own payment count.
    """
    tables = Tables.at(spark, folder)
    return score_span(
        tables.payments,
        start,
        end,
        models=tables.text_models,
        classifier=tables.classifier("short"),
    )


def score_stored_features(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    features: str | None = None,
) -> DataFrame:
    """Rank a stored three-month feature table with the tree ensemble in ``model_leaves``.

    ``features`` is the output of an earlier ``features_long`` run, so a new model can be evaluated without
    reading any payments. If omitted, the table is first built and written to ``output``.
    """
    tables = Tables.at(spark, folder)
    feature_store = Output.at(spark, features or output, "features")
    ensemble = TreeEnsemble.from_table(tables.read("model_leaves"))
    if not features:
        feature_store.write(
            build_features_for_request(tables, Request(lag=2), ensemble).table
        )
    return score(feature_store.read(), ensemble)


def score_with_imported_model(
    spark: SparkSession, folder: Source, model_path: str, lag: int = 2
) -> DataFrame:
    """Rank the latest month's pairs with a classifier that was exported to ``model_path``.

    Accepts ONNX or any other format supported by :func:`memowatch.load_classifier`. Model inputs are
    matched to features by name, so ``lag`` must be at least the lag used in training.
    """
    tables = Tables.at(spark, folder)
    return score_payments(
        tables.payments,
        tables.text_models,
        load_classifier(spark, model_path),
        Request(lag=lag),
    )


def score_csv_long(
    spark: SparkSession, folder: Source, source: str, output: str | None = None
) -> DataFrame:
    """Score the payments CSV at ``source`` and write a CSV of ranked pairs (the default command).

    Each record is treated as a separate payment, and the three-month model scores the latest month. The
    result is read back from the output files; ``position`` is each record's position in those files.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "ranking")
    return score_csv(
        spark, source, target.path, tables.text_models, tables.classifier("long")
    )


def score_mixed_date_files(
    spark: SparkSession,
    folder: Source,
    source: str,
    output: str | None = None,
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Rank the pairs in CSV exports with mixed, undeclared date formats, and write a single CSV file.

    Each file at ``source`` is parsed with the format inferred by ``file_date_formats``. Ambiguous files are reported
    and skipped, and a file that matches no candidate fails the job. The rest are scored as in ``score_csv_long``.
    The result is read back from the ``output`` file; ``position`` is each record's position in that file.
    """
    tables = Tables.at(spark, folder)
    path = output or f"{new_folder(spark, 'ranking')}/ranking.csv"
    layout = CsvLayout(date_candidates=candidates)
    return score_csv(
        spark,
        source,
        path,
        tables.text_models,
        tables.classifier("long"),
        layout=layout,
        one_file=True,
    )


def score_uploads_short(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Validate the uploaded files, rank their latest month with the one-month model, and write the ranking.

    Records that ``ingest_uploads`` would reject are quarantined and do not affect scores. The result is
    read back from the output CSV files; ``position`` is each record's position in those files.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "upload-scores")
    upload_store = UploadStore(target)
    upload_store.merge(tables.read("upload_records"))
    payments = upload_store.payments().withColumn(
        "txn_id", concat_ws(" ", "record_no", "file_name")
    )
    ranking = score_payments(
        payments, tables.text_models, tables.classifier("short"), Request(lag=0)
    )
    return export_ranking(ranking, target / "ranking")
