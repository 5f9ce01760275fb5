"""Streaming jobs that process all available input in the folder and then stop.

Rerunning a job with the same ``output`` resumes it and processes only new files.
To run a job continuously, use its class in :mod:`memowatch.streaming` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from memowatch.sources.storage import Output
from memowatch.sources.tables import Source, Tables
from memowatch.streaming.activity import BurstWindows, Conversations, DailyCounts
from memowatch.streaming.alerts import (
    LiveRanking,
    MessageAlerts,
    PairAlerts,
    ReplyMatches,
)
from memowatch.streaming.intake import CsvUploadLedger, PreparedPayments, UploadLedger


def stream_prepare_payments(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Append deduplicated payments to the prepared table, flagging those posted after month end.

    Returns the same rows as ``prepare_payments``. ``after_month_end`` flags late payments whose month
    may already have been scored without them.
    """
    job = PreparedPayments(Output.at(spark, output, "live-prepared"))
    return job.catch_up(Tables.at(spark, folder).stream("payments"))


def stream_upload_folder(
    spark: SparkSession,
    folder: Source,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Ingest each uploaded file once, and return the ingestion ledger.

    Returns one row per file with its header validity, accepted and rejected record counts, and the
    date range of the accepted records.

    Reads the CSV files at ``files`` if given, and the ``upload_records`` table otherwise.
    """
    job = (CsvUploadLedger if files else UploadLedger)(
        Output.at(spark, output, "live-uploads")
    )
    uploads = (
        job.watch(files) if files else Tables.at(spark, folder).stream("upload_records")
    )
    return job.catch_up(uploads).drop("missing_columns", "doubled_columns")


def stream_daily_counts(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Maintain a running count of payments per sender, receiver and calendar day.

    The result matches ``daily_counts`` over all data received so far. A late-arriving payment updates
    the count for its event date.
    """
    job = DailyCounts(Output.at(spark, output, "live-daily-counts"))
    return job.catch_up(Tables.at(spark, folder).stream("payments"))


def stream_burst_windows(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Detect bursts of five or more payments to the same receiver within a one-hour sliding window.

    Returns one row per pair and window. Windows start every quarter hour, so a burst can appear in several.
    ``low_value_payments`` counts amounts greater than 0 and at most 1.
    """
    job = BurstWindows(Output.at(spark, output, "live-bursts"))
    return job.catch_up(Tables.at(spark, folder).stream("payments"))


def stream_conversations(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Sessionize the payments between two accounts, in both directions, into conversations.

    Returns one row per session (no gap longer than 30 minutes) with the number of payments each account
    sent. A late-arriving payment that bridges two sessions merges them.
    """
    job = Conversations(Output.at(spark, output, "live-conversations"))
    return job.catch_up(Tables.at(spark, folder).stream("payments"))


def stream_hostile_alerts(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Emit one alert for each toxic or threatening message.

    Returns one row per payment that scores at least 0.5 in any toxicity class; ``classes`` lists those
    classes. Redelivered payments do not trigger duplicate alerts.
    """
    tables = Tables.at(spark, folder)
    job = MessageAlerts(
        Output.at(spark, output, "live-message-alerts"), tables.text_models
    )
    return job.catch_up(tables.stream("payments")).drop("year_month")


def stream_pair_alerts(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Emit one alert per pair as soon as it reaches three hostile messages in a week.

    ``trigger_txn_id`` is the first payment to reach the threshold in event-time order, so late-arriving
    data can move an alert earlier. ``hostile_payments`` continues to increase after the alert.
    """
    tables = Tables.at(spark, folder)
    job = PairAlerts(Output.at(spark, output, "live-pair-alerts"), tables.text_models)
    return job.catch_up(tables.stream("payments"))


def stream_reply_matches(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Join each hostile message to the receiver's replies within a day, including each reply's emotion.

    Returns one row per hostile payment and reply made up to 24 hours later, regardless of arrival
    order. Fearful replies suggest a victim; hostile replies suggest a mutual argument.
    """
    tables = Tables.at(spark, folder)
    job = ReplyMatches(Output.at(spark, output, "live-replies"), tables.text_models)
    return job.catch_up(tables.stream("payments"))


def stream_abuse_scores(
    spark: SparkSession, folder: Source, output: str | None = None
) -> DataFrame:
    """Rank the current month's pairs with the one-month model, updating as payments arrive.

    After each micro-batch, the result matches ``abuse_scores_short`` over all data received so far,
    although only new descriptions are processed.
    """
    tables = Tables.at(spark, folder)
    job = LiveRanking(
        Output.at(spark, output, "live-ranking"),
        tables.text_models,
        tables.classifier("short"),
    )
    return job.catch_up(tables.stream("payments"))
