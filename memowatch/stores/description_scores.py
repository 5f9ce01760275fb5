"""A cache of text model scores per distinct description, so that each load scores only new descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, sha2

from memowatch.columns import TOXICITY_CLASSES
from memowatch.functions.calendar import year_month
from memowatch.models.text_models import TextModels
from memowatch.operators.prepare import select_descriptions
from memowatch.operators.signals import SignalFamily, with_signals
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.storage import BatchTable, Output

COLUMNS = [
    "tx_description",
    "payments",
    "first_posted_at",
    *TOXICITY_CLASSES,
    "emotion",
]


class DescriptionScoreStore:
    """Stores scores and payment counts per description, tracking processed payment IDs to avoid double counting.

    Descriptions are joined on their SHA-256 digest, so the join key has a fixed size regardless of text length.
    """

    def __init__(self, output: Output, models: TextModels):
        self._models = models
        self._counted = BatchTable(
            output / "counted_payments",
            partition_by=["posted_month"],
            sorted_by="txn_id",
        )
        self._scores = BatchTable(output / "scores", key=["digest"])

    def merge(self, payments_df: DataFrame, load: int | None = None) -> None:
        """Add new payments to the counts and score any of their descriptions that are not yet stored."""
        load = self._scores.next_batch() if load is None else load
        incoming_df = select_descriptions(payments_df, "posted_at").withColumn(
            "posted_month", year_month("posted_at")
        )
        new_payments_df = checkpoint(
            self._counted.unseen(incoming_df, ["txn_id"], before=load).distinct()
        )
        descriptions_df, _ = run_concurrently(
            payments_df.sparkSession,
            lambda: checkpoint(_aggregate_by_description(new_payments_df)),
            lambda: self._counted.write(
                load, new_payments_df.select("txn_id", "posted_month")
            ),
        )

        unscored_df = self._scores.unseen(descriptions_df, ["digest"], before=load)
        scored_df = with_signals(
            unscored_df,
            self._models,
            [SignalFamily.TOXICITY, SignalFamily.EMOTION],
            bulky=["tx_description"],
        )
        inserts_df = scored_df.select("digest", *COLUMNS)
        existing_df = self._scores.read(load, touching=descriptions_df.select("digest"))
        self._scores.write(
            load,
            (
                inserts_df
                if existing_df is None
                else inserts_df.unionByName(
                    _update_payment_counts(existing_df, descriptions_df)
                )
            ),
        )

    def read(self) -> DataFrame:
        return self._scores.read().select(*COLUMNS)


def _aggregate_by_description(payments_df: DataFrame) -> DataFrame:
    totals_df = payments_df.groupBy("tx_description").agg(
        count("*").alias("payments"), F.min("posted_at").alias("first_posted_at")
    )
    return totals_df.withColumn("digest", sha2("tx_description", 256))


def _update_payment_counts(
    existing_df: DataFrame, descriptions_df: DataFrame
) -> DataFrame:
    """Return the existing rows that match ``descriptions_df``, with updated payment counts and first posting times."""
    increments_df = descriptions_df.selectExpr(
        "digest", "payments AS added", "first_posted_at AS posted_at"
    )
    updates = {
        "payments": expr("payments + added"),
        "first_posted_at": least("first_posted_at", "posted_at"),
    }
    return (
        existing_df.join(increments_df, "digest")
        .withColumns(updates)
        .select(*existing_df.columns)
    )
