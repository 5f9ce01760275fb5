"""Payments enriched with signals, partitioned by month."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from memowatch.models.text_models import TextModels
from memowatch.operators.prepare import filter_by_month_range
from memowatch.operators.signals import SignalFamily, enrich
from memowatch.sources.storage import BatchTable, Output


class EnrichedPayments:
    """Writes large loads in batches of one or more months, so a restart reprocesses only the interrupted batch."""

    def __init__(
        self, output: Output, models: TextModels, payments_per_batch: int = 50_000_000
    ):
        self._models = models
        self._payments_per_batch = payments_per_batch
        self._table = BatchTable(
            output, partition_by=["year_month"], sorted_by="txn_id"
        )
        self.origin = output / "origin"
        """Output where a job can record the table's lineage: its source payments and models."""

    def merge(
        self,
        deliveries_df: DataFrame,
        precomputed: Mapping[SignalFamily, DataFrame] | None = None,
    ) -> None:
        """Enrich and append the payments that are not yet in the table, reusing any ``precomputed`` signals."""
        first_batch_id = self._table.next_batch()
        pending_df = self._table.unseen(
            deliveries_df, ["txn_id"], before=first_batch_id
        )
        batch_dfs = [
            filter_by_month_range(pending_df, months[0], months[-1])
            for months in self._month_groups(pending_df)
        ]
        for batch_id, batch_df in enumerate(batch_dfs or [pending_df], first_batch_id):
            self._table.write(batch_id, enrich(batch_df, self._models, precomputed))

    def read(self) -> DataFrame | None:
        return self._table.read()

    def _month_groups(self, pending_df: DataFrame) -> list[list[int]]:
        groups, running_total = defaultdict(list), 0
        for month, payment_count in sorted(
            pending_df.groupBy("year_month").count().collect()
        ):
            groups[running_total // self._payments_per_batch].append(month)
            running_total += payment_count
        return list(groups.values())
