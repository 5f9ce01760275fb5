"""Behavioural analytics on payments between accounts. These jobs do not require a classifier."""

from pyspark.sql import DataFrame, SparkSession

from memowatch.columns import PAIR_KEYS
from memowatch.operators import contact, graph, hostility, sessions
from memowatch.operators.prepare import deduplicate_payments
from memowatch.operators.quality import build_signal_report
from memowatch.operators.signals import SignalFamily
from memowatch.plans.shared import scored_payments
from memowatch.sources.tables import Source, Tables


def receiver_exposure(spark: SparkSession, folder: Source) -> DataFrame:
    """Count total and new senders of hostile messages per receiver and month.

    Only months with a hostile payment from another account are included. A sender is new in the month
    of its first hostile payment to that receiver.
    """
    return hostility.compute_receiver_exposure(
        scored_payments(Tables.at(spark, folder))
    )


def escalating_relationships(spark: SparkSession, folder: Source) -> DataFrame:
    """Find pairs whose hostile message count increases over three consecutive calendar months.

    Each row represents the last of the three months, with all three counts and that month's maximum
    threat score. Inactive months count as 0.
    """
    return hostility.find_escalations(scored_payments(Tables.at(spark, folder)))


def hostile_spells(spark: SparkSession, folder: Source) -> DataFrame:
    """Find episodes of consecutive months with hostile messages, and the gaps between them.

    Returns one row per pair and episode, including single-month episodes. ``quiet_months_before`` is
    null for a pair's first episode.
    """
    return hostility.find_hostile_episodes(scored_payments(Tables.at(spark, folder)))


def rolling_activity(spark: SparkSession, folder: Source, days: int = 30) -> DataFrame:
    """Aggregate each pair's activity over a rolling window, independent of calendar-month boundaries.

    Returns one row per pair and day with a payment. Counts and mean toxicity cover the trailing ``days``
    calendar days, including that day.
    """
    return hostility.compute_rolling_activity(
        scored_payments(Tables.at(spark, folder)), days
    )


def monthly_signal_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Aggregate volume and toxicity by month and emotion, with subtotals and a grand total.

    Total rows use month 0 for all months and emotion 'all' for all emotions. Distinct pair counts and
    the 75th percentile of toxicity are computed exactly at each grouping level and are not additive.
    """
    return build_signal_report(
        scored_payments(Tables.at(spark, folder), SignalFamily.EMOTION)
    )


def hostile_networks(spark: SparkSession, folder: Source) -> DataFrame:
    """Find connected components of the hostile payment graph to detect serial and group harassment.

    Returns one row per account that sent a hostile payment to, or received one from, another account.
    ``network_id`` is the smallest account id in the component.
    """
    return graph.find_hostile_networks(scored_payments(Tables.at(spark, folder)))


def risk_propagation(spark: SparkSession, folder: Source, steps: int = 10) -> DataFrame:
    """Score each account's proximity to confirmed abusive senders in the payment graph.

    ``proximity`` is personalised PageRank after ``steps`` iterations and sums to 1. A high value for an
    account that is not a ``confirmed_sender`` may indicate an abusive sender's alternate account.
    """
    tables = Tables.at(spark, folder)
    return graph.compute_personalized_pagerank(
        tables.deliveries, tables.verdicts, steps
    )


def message_bursts(spark: SparkSession, folder: Source) -> DataFrame:
    """Sessionise payments into bursts and score the concatenated text to detect abuse split across messages.

    Each row is a burst of two or more payments for a pair with no gap over 30 minutes. ``joined_toxicity``
    is the score of the concatenated cleaned text; ``max_toxicity`` is the highest single-message score.
    """
    tables = Tables.at(spark, folder)
    models = tables.text_models
    return sessions.score_bursts(
        tables.deliveries, models.splitter, models.toxicity, models.repairer
    )


def daily_counts(spark: SparkSession, folder: Source) -> DataFrame:
    """Compute the payment count, total amount, and first and last timestamps per pair and calendar day."""
    return contact.aggregate_daily_totals(
        deduplicate_payments(
            Tables.at(spark, folder).deliveries,
            *PAIR_KEYS,
            "tx_day",
            "tx_date",
            "amount"
        )
    )


def low_value_messaging(
    spark: SparkSession, folder: Source, min_messages: int = 5
) -> DataFrame:
    """Find pairs that use low-value payments as a messaging channel, and count the receiver's replies.

    A message is a payment to another account with non-empty text and an amount in (0, 1]. Returns one row
    per pair-month with at least ``min_messages`` messages; ``replies`` counts all reverse-direction payments.
    """
    return contact.find_low_value_channels(
        Tables.at(spark, folder).deliveries, min_messages
    )


def reply_latency(spark: SparkSession, folder: Source) -> DataFrame:
    """Return the receiver's next reply to each payment and the reply latency.

    Both are null if there is no reply. One reply can match multiple payments; self-payments are excluded.
    """
    return contact.find_next_replies(Tables.at(spark, folder).deliveries)


def unanswered_streaks(spark: SparkSession, folder: Source) -> DataFrame:
    """Summarise streaks of consecutive payments that received no reply.

    Returns one row per pair of distinct accounts, with the streak count, the length and start of the
    longest streak, and the currently unanswered streak in ``open_streak``.
    """
    return contact.find_unanswered_streaks(Tables.at(spark, folder).deliveries)


def approx_distinct_senders(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimate distinct senders per receiver over one- and three-month windows, to help identify businesses.

    ``payments`` is exact. Both sender counts have a standard error below 1%.
    """
    return contact.estimate_distinct_senders(Tables.at(spark, folder).deliveries)
