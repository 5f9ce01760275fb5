"""Incrementally updated monthly pair features, including late-arriving payments for closed months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from memowatch.columns import MONTHLY_FEATURES, MONTHLY_STATISTICS, PAIR_MONTH_KEYS
from memowatch.models.text_models import TextModels
from memowatch.operators.relationships import summarise
from memowatch.operators.signals import enrich
from memowatch.session import checkpoint
from memowatch.sources.storage import BatchTable, Output


class PairMonthStore:
    """Stores features along with per-payment signals, since exact medians cannot be merged from partial aggregates.

    A merge scores only the new payments and re-aggregates only the affected pair-months.
    """

    def __init__(self, output: Output, models: TextModels):
        self._models = models
        self._payments = BatchTable(
            output / "payments", partition_by=["year_month"], sorted_by="txn_id"
        )
        self._features = BatchTable(
            output / "pair_months", key=PAIR_MONTH_KEYS, partition_by=["year_month"]
        )

    def merge(self, deliveries_df: DataFrame, load: int | None = None) -> None:
        """Append the payments in ``deliveries_df`` that are not yet stored and upsert their monthly features.

        Matching against earlier loads takes several passes over the incoming rows and the affected stored
        rows, so both are checkpointed. The initial load and the unaffected history are not.
        """
        load = self._features.next_batch() if load is None else load
        if load > 0:
            deliveries_df = checkpoint(
                deliveries_df.select(
                    "txn_id", *PAIR_MONTH_KEYS, "tx_date", "amount", "tx_description"
                )
            )
        new_payments_df = self._payments.unseen(deliveries_df, ["txn_id"], before=load)
        payments_df = self._payments.write(
            load, enrich(new_payments_df, self._models).withColumn("load", lit(load))
        )
        if load > 0:
            existing_df = self._payments.read(
                load,
                touching=checkpoint(payments_df.select(*PAIR_MONTH_KEYS).distinct()),
            )
            payments_df = (
                payments_df
                if existing_df is None
                else payments_df.unionByName(checkpoint(existing_df))
            )
        self._features.write(
            load,
            summarise(
                payments_df, {**MONTHLY_STATISTICS, "load": ["min", "max"]}, unique=True
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the unscaled features of every pair-month, optionally using only the loads below ``before``."""
        return self._features.read(before).selectExpr(
            *PAIR_MONTH_KEYS, *MONTHLY_FEATURES
        )

    def changes_since(self, load: int) -> DataFrame:
        """Return all rows with a ``merge_action`` column: inserted, updated or kept by loads from ``load`` onward."""
        action_expr = f"CASE WHEN load_max < {load} THEN 'kept' WHEN load_min < {load} THEN 'updated' ELSE 'inserted' END"
        return self._features.read().selectExpr(
            *PAIR_MONTH_KEYS, *MONTHLY_FEATURES, f"{action_expr} AS merge_action"
        )
