"""Normalize, filter and deduplicate the raw payment feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from memowatch.columns import ACCOUNT_PAIR_KEYS, PAIR_KEYS, REQUIRED_COLUMNS
from memowatch.errors import MemowatchError, require_columns
from memowatch.functions.amounts import finite_or_null, parse_amount
from memowatch.functions.calendar import (
    first_day_of_month,
    timestamp_ntz_literal,
    parse_timestamp,
    shift_month,
    year_month,
)
from memowatch.functions.text import null_to_empty
from memowatch.session import checkpoint

IS_COMPLETE = (
    "sender_id IS NOT NULL AND receiver_id IS NOT NULL AND tx_date IS NOT NULL"
)


def normalize_payments(
    df: DataFrame, date_format: str | None = None, keep: Sequence[Column] = ()
) -> DataFrame:
    """Validate the five required payment columns, cast ``tx_date`` and add ``txn_id`` if it is missing.

    Rows that share a ``txn_id`` must be exact duplicates. Without that column, each row is treated
    as a separate payment. The generated ids are checkpointed, along with the required columns and
    ``keep``, so that task retries cannot change them.
    """
    require_columns(df.columns, REQUIRED_COLUMNS, "the payments")
    dtypes = dict(df.dtypes)
    if (dtypes["sender_id"] == "string") != (dtypes["receiver_id"] == "string"):
        raise MemowatchError(
            "sender_id and receiver_id must both be text or both be numbers"
        )
    if dtypes["tx_date"] == "string":
        df = df.withColumn("tx_date", parse_timestamp(col("tx_date"), date_format))
    elif dtypes["tx_date"] != "timestamp_ntz":
        df = df.withColumn("tx_date", col("tx_date").cast("timestamp_ntz"))
    if "txn_id" in dtypes:
        return df
    return checkpoint(
        df.select(
            monotonically_increasing_id().alias("txn_id"), *REQUIRED_COLUMNS, *keep
        )
    )


def usable_deliveries(
    payments: DataFrame, extra: Sequence[Column | str] = ()
) -> DataFrame:
    """Return typed rows with a non-null sender, receiver and date. Duplicates are not removed.

    An invalid amount is replaced with 0 and ``amount_valid`` is set to false.
    """
    is_string_amount = dict(payments.dtypes)["amount"] == "string"
    amount = (
        parse_amount(col("amount"))
        if is_string_amount
        else finite_or_null(col("amount").cast("double"))
    )
    return (
        payments.where(IS_COMPLETE)
        .withColumn("amount", amount)
        .select(
            "txn_id",
            *PAIR_KEYS,
            "tx_date",
            expr("date(tx_date) AS tx_day"),
            year_month("tx_date").alias("year_month"),
            null_to_empty(col("tx_description").cast("string")).alias("tx_description"),
            expr("coalesce(amount, 0D) AS amount"),
            expr("amount IS NOT NULL AS amount_valid"),
            *extra,
        )
    )


def deduplicate_payments(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``txn_id`` and ``columns``, one row per payment. Duplicates are combined map-side before the shuffle."""
    return deliveries.select("txn_id", *columns).distinct()


def find_incomplete_deliveries(
    payments: DataFrame, extra: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the rows dropped by :func:`usable_deliveries`, with the names of their null key columns."""
    missing_columns_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in [*PAIR_KEYS, "tx_date"]
    )
    return payments.where(f"NOT ({IS_COMPLETE})").select(
        "txn_id",
        *REQUIRED_COLUMNS,
        expr(f"concat_ws(',', {missing_columns_sql}) AS missing"),
        *extra,
    )


def select_descriptions(payments: DataFrame, *columns: str) -> DataFrame:
    """Select the description of every row, including incomplete ones, replacing null with ``''``."""
    return payments.select(
        "txn_id", null_to_empty("tx_description").alias("tx_description"), *columns
    )


def filter_by_date_range(
    payments: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Keep payments from ``start`` (inclusive) to ``end`` (exclusive). The predicate is pushed down to the scan."""
    return payments.where(
        (col("tx_date") >= timestamp_ntz_literal(start))
        & (col("tx_date") < timestamp_ntz_literal(end))
    )


def filter_by_month_range(
    payments: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Keep payments from ``first_month`` to ``last_month``, inclusive."""
    return filter_by_date_range(
        payments,
        first_day_of_month(first_month),
        first_day_of_month(shift_month(last_month, 1)),
    )


def split_by_posting_time(
    payments: DataFrame, cutoff: date | str
) -> tuple[DataFrame, DataFrame]:
    """Split payments into those posted before ``cutoff`` and those posted at or after it."""
    is_before_cutoff = col("posted_at") < timestamp_ntz_literal(cutoff)
    return payments.where(is_before_cutoff), payments.where(~is_before_cutoff)


def exclude_self_payments(df: DataFrame) -> DataFrame:
    return df.where("sender_id <> receiver_id")


def reverse_pairs(df: DataFrame) -> DataFrame:
    """Swap sender and receiver so that a reply has the same join key as the original payment."""
    return df.withColumns(
        {"sender_id": col("receiver_id"), "receiver_id": col("sender_id")}
    )


def with_undirected_key(df: DataFrame) -> DataFrame:
    """Add a direction-independent pair key. An existing key is left as is to preserve partitioning."""
    if set(ACCOUNT_PAIR_KEYS) <= set(df.columns):
        return df
    return df.withColumns(
        {"account_low": least(*PAIR_KEYS), "account_high": greatest(*PAIR_KEYS)}
    )
