"""Streaming ingestion of the payment feed and uploaded files."""

from pyspark.sql import DataFrame

from memowatch.functions.calendar import year_month
from memowatch.operators.prepare import find_incomplete_deliveries, usable_deliveries
from memowatch.session import run_concurrently
from memowatch.sources.csv_records import read_csv_records
from memowatch.sources.storage import BatchTable, Folder, Output
from memowatch.stores.uploads import UploadStore
from memowatch.streaming.job import StreamJob


class PreparedPayments(StreamJob):
    """Deduplicate and append valid payments, flagging those posted after month end. Quarantine incomplete records."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.prepared = BatchTable(
            output / "prepared", partition_by=["year_month"], sorted_by="txn_id"
        )
        self.quarantine = BatchTable(
            output / "quarantine", partition_by=["posted_month"], sorted_by="txn_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = (year_month("posted_at") > year_month("tx_date")).alias(
            "after_month_end"
        )
        posted_month = year_month("posted_at").alias("posted_month")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.prepared.append_new(
                batch_id, usable_deliveries(batch_df, [is_late]), ["txn_id"]
            ),
            lambda: self.quarantine.append_new(
                batch_id,
                find_incomplete_deliveries(batch_df, [posted_month]),
                ["txn_id"],
            ),
        )

    def result(self) -> DataFrame | None:
        return self.prepared.read()


class UploadLedger(StreamJob):
    """Ingest each uploaded file exactly once. All records of a file must arrive in the same micro-batch."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.uploads = UploadStore(output)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.uploads.merge(batch_df, batch_id)

    def result(self) -> DataFrame | None:
        return self.uploads.ledger()


class CsvUploadLedger(UploadLedger):
    """Ingest each CSV file that lands in a folder exactly once. Files must be fully written when they appear."""

    def watch(self, folder: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return this job's input stream: the paths of new files, without their content."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = self.output.spark.readStream.format("binaryFile").schema(schema)
        path_pattern = Folder(self.output.spark, folder).pattern
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .load(path_pattern)
            .select("path")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            super().store(read_csv_records(batch_df.sparkSession, paths), batch_id)
