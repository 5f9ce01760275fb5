"""Streaming aggregations of payment activity between accounts. None of these jobs uses the description text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from memowatch.columns import ACCOUNT_PAIR_KEYS, PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.functions.amounts import is_low_value
from memowatch.functions.calendar import year_month
from memowatch.operators.contact import aggregate_daily_totals
from memowatch.operators.prepare import usable_deliveries
from memowatch.operators.sessions import (
    merge_across_month_boundaries,
    aggregate_conversation_slots,
    merge_conversations,
)
from memowatch.session import checkpoint
from memowatch.sources.storage import BatchTable, Output
from memowatch.streaming.job import StreamJob

MONTH_PARTITION_COLUMNS = ["year_month"]


class _CountingJob(StreamJob):
    """Base job that tracks processed payments, partitioned by month, to deduplicate redeliveries."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.counted = BatchTable(
            output / "payments",
            partition_by=MONTH_PARTITION_COLUMNS,
            sorted_by="txn_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return usable_deliveries(stream_df).select(
            "txn_id", *PAIR_MONTH_KEYS, "tx_date", "tx_day", "amount"
        )

    def new_payments(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.counted.append_new(batch_id, batch_df, ["txn_id"])


def _read_without_month(table: BatchTable) -> DataFrame | None:
    df = table.read()
    return None if df is None else df.drop("year_month")


class DailyCounts(_CountingJob):
    """Maintains running payment totals, with one row per pair and calendar day."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.counts = BatchTable(
            output / "counts",
            key=[*PAIR_KEYS, "tx_day"],
            partition_by=MONTH_PARTITION_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_df = aggregate_daily_totals(
            self.new_payments(batch_df, batch_id)
        ).withColumn("year_month", year_month("tx_day"))
        aggregations = {
            "payments": "sum",
            "amount_sum": "sum",
            "first_tx_date": "min",
            "last_tx_date": "max",
        }
        self.counts.add_up(batch_id, partial_df, aggregations)

    def result(self) -> DataFrame | None:
        return _read_without_month(self.counts)


class BurstWindows(_CountingJob):
    """Detects sliding windows in which a sender pays the same receiver at least ``min_payments`` times."""

    def __init__(
        self,
        output: Output,
        min_payments: int = 5,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(output)
        self.min_payments = min_payments
        self.length = length
        self.slide = slide
        self.counts = BatchTable(
            output / "counts",
            key=[*PAIR_KEYS, "window_start"],
            partition_by=MONTH_PARTITION_COLUMNS,
        )
        self.windows = BatchTable(
            output / "windows",
            key=[*PAIR_KEYS, "window_start"],
            partition_by=MONTH_PARTITION_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_df = (
            self.new_payments(batch_df, batch_id)
            .groupBy(*PAIR_KEYS, window("tx_date", self.length, self.slide))
            .agg(
                count("*").alias("payments"),
                count_if(is_low_value(col("amount"))).alias("low_value_payments"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("year_month", year_month("window_start"))
            .drop("window")
        )
        counts_df = self.counts.add_up(
            batch_id, partial_df, {"payments": "sum", "low_value_payments": "sum"}
        )
        self.windows.write(
            batch_id, counts_df.where(col("payments") >= self.min_payments)
        )

    def result(self) -> DataFrame | None:
        return _read_without_month(self.windows)


class Conversations(_CountingJob):
    """Sessionizes the payments between two accounts, in both directions, into conversations.

    Spark only emits session windows once the watermark has passed, which would drop late payments.
    Instead, conversations are stored split at month boundaries, and each micro-batch is merged with
    the stored conversations of the affected account pairs and months.
    """

    def __init__(self, output: Output):
        super().__init__(output)
        self.conversations = BatchTable(
            output / "conversations",
            key=[*ACCOUNT_PAIR_KEYS, *MONTH_PARTITION_COLUMNS],
            partition_by=MONTH_PARTITION_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = checkpoint(
            aggregate_conversation_slots(self.new_payments(batch_df, batch_id))
        )
        existing_df = self.conversations.read(
            batch_id,
            touching=partial_sessions_df.select(*self.conversations.key).distinct(),
        )
        partial_sessions_df = (
            partial_sessions_df
            if existing_df is None
            else partial_sessions_df.unionByName(existing_df)
        )
        self.conversations.write(
            batch_id, merge_conversations(partial_sessions_df, within="year_month")
        )

    def result(self) -> DataFrame | None:
        monthly_df = self.conversations.read()
        return None if monthly_df is None else merge_across_month_boundaries(monthly_df)
