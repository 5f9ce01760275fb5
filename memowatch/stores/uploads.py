"""Storage for uploaded files: accepted payments, quarantined records, and a ledger of loaded files."""

from pyspark.sql import DataFrame

from memowatch.operators.uploads import (
    accepted,
    validate_headers,
    validate_records,
    build_ledger_entries,
    rejected,
)
from memowatch.session import checkpoint, run_concurrently
from memowatch.sources.storage import BatchTable, Output


class UploadStore:
    """Ingests uploaded files. A file is committed once it appears in the ledger, which is written last."""

    def __init__(self, output: Output):
        self._payments = BatchTable(output / "payments")
        self._quarantine = BatchTable(output / "quarantine")
        self._ledger = BatchTable(output / "ledger")

    def merge(self, records_df: DataFrame, load: int | None = None) -> None:
        """Validate and load the files in ``records_df`` whose names are not yet in the ledger."""
        load = self._ledger.next_batch() if load is None else load
        headers_df = self._ledger.unseen(
            checkpoint(validate_headers(records_df)), ["file_name"], before=load
        )
        validated_df = validate_records(records_df, headers_df)
        run_concurrently(
            records_df.sparkSession,
            lambda: self._payments.write(load, accepted(validated_df)),
            lambda: self._quarantine.write(load, rejected(validated_df)),
        )
        self._ledger.write(load, build_ledger_entries(headers_df, validated_df))

    def payments(self) -> DataFrame | None:
        return self._payments.read(before=self._ledger.next_batch())

    def quarantine(self) -> DataFrame | None:
        return self._quarantine.read(before=self._ledger.next_batch())

    def ledger(self) -> DataFrame | None:
        return self._ledger.read()
