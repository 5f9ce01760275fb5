"""Payment ingestion, export and data quality jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from memowatch.operators import uploads
from memowatch.operators.date_formats import CANDIDATE_FORMATS, infer_date_formats
from memowatch.operators.periods import Request, audit_windows, compute_monthly_coverage
from memowatch.operators.prepare import find_incomplete_deliveries
from memowatch.operators.quality import compute_feed_quality
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.csv_files import export_payments, payment_fields
from memowatch.sources.csv_records import read_csv_records
from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables
from memowatch.stores.uploads import UploadStore

log = logging.getLogger(__name__)

AUDITED_REQUESTS = {
    "long": Request(lag=2),
    "short": Request(lag=0),
    "month_only": Request(score_month=11),
    "year_only": Request(score_year=2023),
    "explicit": Request(score_month=1, score_year=2024, lag=3),
}


def prepare_payments(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write typed, deduplicated payments partitioned by month, and quarantine rows missing a party or date.

    Returns one row per valid payment. Amounts are parsed as decimals with optional commas; unparseable
    amounts are set to 0 with ``amount_valid`` false. Null descriptions become empty strings. The tables
    are written to ``output/prepared`` and ``output/quarantine``.
    """
    tables = Tables.at(spark, folder)
    target = Output.at(spark, output, "prepared")
    valid_payments = tables.deliveries.distinct()
    incomplete_payments = find_incomplete_deliveries(tables.payments).distinct()
    stored_payments, _ = run_concurrently(
        spark,
        lambda: (target / "prepared").write(valid_payments, ["year_month"]),
        lambda: (target / "quarantine").write(incomplete_payments),
    )
    return stored_payments


def export_payments_csv(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Export the prepared payments to one CSV directory per month and return the exported rows.

    The files follow RFC 4180 and contain a header and the five payment columns. Descriptions are
    preserved verbatim; ``txn_id`` is not exported.
    """
    return export_payments(
        Tables.at(spark, folder).deliveries.distinct(),
        Output.at(spark, output, "export"),
    )


def ingest_uploads(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Incrementally load new uploaded files into a typed table and quarantine invalid records.

    Returns one row per accepted record, keyed by ``file_name`` and ``record_no``. Column positions are
    resolved from each file's header. Unparseable amounts are null; see ``upload_quarantine`` for the
    rejection reasons.

    Reads the CSV files at ``files`` if provided, otherwise the ``upload_records`` table.
    """
    store = UploadStore(Output.at(spark, output, "uploads"))
    store.merge(
        read_csv_records(spark, files)
        if files
        else Tables.at(spark, folder).read("upload_records")
    )
    return store.payments()


def upload_quarantine(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Write all rejected upload records and files to quarantine so they can be corrected.

    ``reason`` is the first failed check, in order: 'bad_header' (a payment column is missing or
    duplicated), 'malformed' (invalid quoting or wrong field count), 'bad_party' (an id is not a
    64-bit integer) and 'bad_date' (not an ISO date or timestamp).
    """
    records = Tables.at(spark, folder).read("upload_records")
    target = Output.at(spark, output, "quarantine")
    headers = checkpoint(uploads.validate_headers(records))
    rejected_files = headers.where("NOT header_valid").select(
        "file_name", "missing_columns", "doubled_columns"
    )
    quarantined_records, _, rejected_file_count = run_concurrently(
        spark,
        lambda: (target / "records").write(
            uploads.rejected(uploads.validate_records(records, headers))
        ),
        lambda: (target / "refused_files").write(rejected_files),
        rejected_files.count,
    )
    if rejected_file_count:
        log.warning(
            f"{rejected_file_count} files were refused for their headers; see {target.path}/refused_files"
        )
    return quarantined_records


def file_date_formats(
    spark: SparkSession,
    folder: Source,
    source: str,
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Infer the date format of each CSV file at ``source`` from all of its date values, before loading.

    Returns one row per file with records. ``outcome`` is 'accepted' with a ``date_format``; 'ambiguous' if the
    ``fitting_formats`` parse the ``example`` date differently; or 'unreadable' if none of the ``candidates`` match.
    """
    with payment_fields(spark, source) as fields:
        return checkpoint(infer_date_formats(fields, candidates))


def payment_quality_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Report monthly counts of redelivered, incomplete, unparseable, late and duplicate payments in the raw feed.

    ``delivered_rows`` counts raw rows; the other columns count payments. Payments without a date are
    grouped under month 0. A payment is late if posted more than a day after it was made. ``lookalikes``
    counts payments that differ from another payment only by id.
    """
    return compute_feed_quality(Tables.at(spark, folder).payments)


def month_coverage(spark: SparkSession, folder: Source) -> DataFrame:
    """Report which calendar months have payments and the maximum lag available for scoring each.

    Returns one row per month from the first to the last. ``max_lag`` is the number of consecutive months
    with payments immediately preceding that month, or null if the month itself has no payments.
    """
    return compute_monthly_coverage(Tables.at(spark, folder).deliveries)


def window_audit(
    spark: SparkSession, folder: Source, requests: dict[str, Request] | None = None
) -> DataFrame:
    """Resolve scoring requests and count the payments and pairs that each would exclude.

    Returns one row per request that matches a month with payments. The window runs from ``window_start``
    (inclusive) to ``window_end`` (exclusive). ``pairs_unscored`` counts pairs that have payments, but none
    in the scoring month.
    """
    return audit_windows(
        Tables.at(spark, folder).deliveries, requests or AUDITED_REQUESTS
    )
