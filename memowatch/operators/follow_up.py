"""Track a sender's activity after abuse is confirmed, including contact through relay accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from memowatch.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.functions.calendar import time_bucket
from memowatch.models.text_models import TextModels
from memowatch.operators.ordered import before, with_running_aggregates
from memowatch.operators.prepare import exclude_self_payments
from memowatch.operators.signals import (
    ALERT_THRESHOLD,
    SignalFamily,
    with_hostility,
    with_signals,
)
from memowatch.operators.skew import join_skewed
from memowatch.session import checkpoint, run_concurrently

ROUTE_KEYS = [*PAIR_KEYS, "via_id"]


def summarize_post_verdict_contact(
    deliveries: DataFrame, verdicts: DataFrame, models: TextModels
) -> DataFrame:
    """For each confirmed pair-month, count later payments to the receiver and other accounts sent hostile payments."""
    cases = checkpoint(
        verdicts.where("label = 1").selectExpr(
            *PAIR_MONTH_KEYS, "reviewed_at AS confirmed_at"
        )
    )
    confirmed_senders = cases.groupBy("sender_id").agg(
        F.min("confirmed_at").alias("watched_from")
    )
    later_deliveries = join_skewed(deliveries, confirmed_senders, ["sender_id"]).where(
        "tx_date > watched_from"
    )
    payments = checkpoint(
        with_hostility(later_deliveries, models).select(
            *PAIR_KEYS, "tx_date", "hostile"
        )
    )

    contact_stats = (
        join_skewed(payments, cases, PAIR_KEYS)
        .where("tx_date > confirmed_at")
        .groupBy(*PAIR_MONTH_KEYS)
        .agg(
            expr("count(*) AS later_payments"),
            expr("count_if(hostile) AS later_hostile"),
            expr("min(tx_date) AS first_contact_at"),
        )
    )
    return (
        _with_later_targets(cases, payments)
        .join(contact_stats, PAIR_MONTH_KEYS, "left")
        .fillna(0, ["later_payments", "later_hostile"])
        .selectExpr(
            *PAIR_MONTH_KEYS,
            "confirmed_at",
            "later_payments",
            "later_hostile",
            "first_contact_at",
            "targets - int(later_hostile > 0 AND sender_id <> receiver_id) AS other_targets",
        )
    )


def _with_later_targets(cases: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the accounts whose last hostile message from the sender came after each case was confirmed.

    Cases and targets are unioned into one timeline per sender to avoid a many-to-many join.
    """
    targets = (
        exclude_self_payments(payments.where("hostile"))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("tx_date").alias("time"))
    )
    timeline = cases.selectExpr(
        "*", "confirmed_at AS time", "0 AS is_target"
    ).unionByName(targets.selectExpr("*", "1 AS is_target"), allowMissingColumns=True)
    latest_first = [desc("time"), "is_target", "receiver_id", "year_month"]
    running_counts = with_running_aggregates(
        timeline, ["sender_id"], latest_first, {"targets": before("sum", "is_target")}
    )
    return running_counts.where("is_target = 0")


def find_relay_accounts(
    deliveries: DataFrame,
    verdicts: DataFrame,
    models: TextModels,
    max_delay: str = "168 hours",
) -> DataFrame:
    """Find intermediaries that paid a confirmed case's receiver within ``max_delay`` of being paid by its sender."""
    payments = exclude_self_payments(deliveries).withColumn(
        "slot", time_bucket("tx_date", max_delay)
    )
    routes = checkpoint(
        _find_two_hop_paths(
            verdicts.where("label = 1").select(*PAIR_KEYS).distinct(), payments
        )
    )

    # Time buckets are max_delay wide, so the first funding in a payment's bucket and the last in the
    # previous bucket are enough to decide whether it was funded in time, regardless of payment volume.
    first_hops = payments.withColumnRenamed("receiver_id", "via_id")
    funding_times = (
        join_skewed(
            first_hops,
            routes.select("sender_id", "via_id").distinct(),
            ["sender_id", "via_id"],
        )
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("sender_id", "via_id", expr("slot + ahead AS slot"))
        .agg(
            expr("min(IF(ahead = 0, tx_date, NULL)) AS first_in_slot"),
            expr("max(IF(ahead = 1, tx_date, NULL)) AS last_before_slot"),
        )
    )
    funded_routes = checkpoint(
        join_skewed(routes, checkpoint(funding_times), ["sender_id", "via_id"])
    )
    second_hops = payments.withColumnRenamed("sender_id", "via_id")
    relayed = join_skewed(
        second_hops, funded_routes, ["via_id", "receiver_id", "slot"]
    ).where(
        f"first_in_slot < tx_date OR tx_date - last_before_slot <= INTERVAL {max_delay}"
    )
    scored = with_signals(
        relayed.select(*ROUTE_KEYS, "txn_id", "tx_date", "tx_description"),
        models,
        [SignalFamily.TOXICITY],
    )
    return scored.groupBy(*ROUTE_KEYS).agg(
        expr("count(*) AS relayed_payments"),
        expr(f"count_if(toxicity >= {ALERT_THRESHOLD}) AS hostile_payments"),
        expr("min(tx_date) AS first_relayed_at"),
    )


def _find_two_hop_paths(cases: DataFrame, payments: DataFrame) -> DataFrame:
    """Find every account that was paid by a case's sender and has paid its receiver.

    Each case is expanded from its lower-degree endpoint and semi-joined on the other, so a case
    involving a large biller does not fan out to all of its payers.
    """
    cases, edges = run_concurrently(
        cases.sparkSession,
        lambda: checkpoint(cases),
        lambda: checkpoint(payments.select(*PAIR_KEYS).distinct()),
    )
    hops = {
        "sender_id": edges.toDF("sender_id", "via_id"),
        "receiver_id": edges.toDF("via_id", "receiver_id"),
    }
    for key in PAIR_KEYS:
        cases = join_skewed(
            cases, edges.groupBy(key).agg(count("*").alias(f"{key}_partners")), [key]
        )
    cases = checkpoint(
        cases.selectExpr(
            *PAIR_KEYS, "sender_id_partners <= receiver_id_partners AS from_sender"
        )
    )

    def expand_paths(start_key: str, end_key: str, predicate: str) -> DataFrame:
        candidates = checkpoint(
            join_skewed(hops[start_key], cases.where(predicate), [start_key])
        )
        return join_skewed(
            candidates, hops[end_key], ["via_id", end_key], "left_semi"
        ).select(*ROUTE_KEYS)

    forward_paths, backward_paths = run_concurrently(
        cases.sparkSession,
        lambda: expand_paths("sender_id", "receiver_id", "from_sender"),
        lambda: expand_paths("receiver_id", "sender_id", "NOT from_sender"),
    )
    return forward_paths.union(backward_paths)
