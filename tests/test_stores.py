"""Tests for stored tables: idempotent reruns, failure recovery and load ordering."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from memowatch import Output, Tables, session
from memowatch.columns import TOXICITY_CLASSES
from memowatch.errors import MemowatchError
from memowatch.models.signal import Signal
from memowatch.operators.relationships import summarise
from memowatch.operators.signals import SignalFamily
from memowatch.plans import history, intake, text
from memowatch.session import CHECKPOINT_DIR_KEY, create_local_dataframe, new_folder
from memowatch.sources import storage
from memowatch.sources.storage import BatchTable
from memowatch.stores import pair_months
from memowatch.stores.cases import CaseStore
from memowatch.stores.description_scores import DescriptionScoreStore
from memowatch.stores.enriched import EnrichedPayments
from memowatch.stores.pair_months import PairMonthStore
from memowatch.stores.uploads import UploadStore
from tests.support import (
    SqlReference,
    assert_tables_equal,
    make_input_folder,
    make_payment,
    get_physical_plan,
    stopping_at,
)


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, tmp_path / "store")


def test_failed_write_preserves_previous_version(spark, output):
    with pytest.raises(MemowatchError):
        output.read()
    output.write(spark.range(3))
    with pytest.raises(PySparkException):
        output.write(
            spark.range(3).selectExpr("IF(id < 2, id, raise_error('stop')) AS id")
        )
    assert output.read().count() == 3
    output.write(spark.range(5))
    assert output.read().count() == 5


def test_empty_partitioned_table_preserves_schema(spark, output):
    table = BatchTable(output, key=["id"], partition_by=["part"])
    for batch_id in range(2):
        table.write(batch_id, spark.range(0).selectExpr("1 AS part", "id"))
    assert (table.read().columns, table.read().count()) == (["part", "id"], 0)


def test_batches_are_replaced_upserted_and_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(storage, "BATCHES_PER_FOLD", 3)
    table = BatchTable(output, key=["key"])

    def write_and_read(batch_id, *rows):
        table.write(
            batch_id, create_local_dataframe(spark, rows, "key string, value int")
        )
        return sorted(map(tuple, table.read().collect()))

    assert table.read() is None
    write_and_read(0, ("a", 1), ("a", 2), ("b", 3))
    assert write_and_read(1, ("b", 4)) == [("a", 1), ("a", 2), ("b", 4)]
    assert write_and_read(1, ("a", 5)) == [("a", 5), ("b", 3)]
    assert write_and_read(2, ("c", 6)) == [("a", 5), ("b", 3), ("c", 6)]
    assert all("batch=2" in path for path in table.read().inputFiles())
    assert write_and_read(2, ("b", 7)) == [("a", 5), ("b", 7)]
    assert table.read(before=1).count() == 3


def test_appended_batches_use_tiered_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(storage, "BATCHES_PER_FOLD", 2)
    table = BatchTable(output)
    for batch_id in range(7):
        assert table.append_new(
            batch_id, spark.range(batch_id + 1), ["id"]
        ).collect() == [(batch_id,)]
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
        "batch=6",
    }


def test_keyed_read_prunes_partitions_and_filters_before_shuffle(spark, output):
    table = BatchTable(output, key=["id"])
    for batch_id in range(2):
        table.write(batch_id, spark.range(1000).withColumn("value", lit(batch_id)))
    matched_df = table.read(touching=create_local_dataframe(spark, [(7,)], "id int"))
    plan = get_physical_plan(matched_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert "key_bucket" in plan.partition("PartitionFilters:")[2].partition("]")[0]
    assert matched_df.collect() == [(7, 1)]


def test_read_bytes_returns_full_file_and_enforces_size_limit(spark, tmp_path):
    directory = storage.Folder(spark, tmp_path)
    for name, repeats in [("small", 1), ("large", 10_000)]:
        (tmp_path / name).write_bytes(bytes(range(256)) * repeats)
        assert directory.read_bytes(name) == (tmp_path / name).read_bytes()
    with pytest.raises(MemowatchError, match="larger than 255"):
        directory.read_bytes("small", limit=255)


def test_checkpoints_are_written_to_shared_folder(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    checkpointed_df = session.checkpoint(spark.range(3))
    assert list(tmp_path.rglob("part-*"))
    assert checkpointed_df.count() == 3


def test_default_output_path_is_under_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default: {CHECKPOINT_DIR_KEY: "hdfs://cluster/shared/"}[key],
    )
    assert new_folder(spark, "job").startswith("hdfs://cluster/shared/memowatch/job-")


def test_prepare_payments_and_quarantine_are_idempotent(
    spark, folder, expected, output
):
    intake.prepare_payments(spark, folder, output.path)
    assert_tables_equal(
        intake.prepare_payments(spark, folder, output.path),
        expected["prepare_payments"],
    )
    quarantine = dict(
        (output / "quarantine").read().select("txn_id", "missing").collect()
    )
    assert (
        len(quarantine)
        == expected["distinct_payments"].num_rows
        - expected["prepare_payments"].num_rows
    )
    assert [quarantine[txn_id] for txn_id in (300, 301, 302)] == [
        "sender_id",
        "receiver_id",
        "tx_date",
    ]


def test_rejected_files_report_missing_and_duplicate_columns(spark, folder, output):
    intake.upload_quarantine(spark, folder, output.path)
    report = (
        (output / "refused_files").read().where("file_name = 'doubled.csv'").first()
    )
    assert (report.missing_columns, report.doubled_columns) == (
        ["tx_description"],
        ["amount"],
    )


def test_upload_merge_recovers_from_failure_and_loads_exactly_once(
    spark, folder, expected, output
):
    store = UploadStore(output)
    records_df = Tables(spark, folder).read("upload_records")
    store.merge(records_df.where("file_name = 'odd.csv'"))
    with stopping_at("/ledger/"):
        store.merge(records_df)
    assert {row.file_name for row in store.payments().collect()} == {"odd.csv"}
    store.merge(records_df)
    store.merge(records_df)
    assert_tables_equal(store.payments(), expected["ingest_uploads"])
    assert_tables_equal(store.quarantine(), expected["upload_quarantine"])


def test_pair_month_merge_recovers_from_failure_and_is_idempotent(
    spark, folder, expected, models, output
):
    store = PairMonthStore(output, models)
    deliveries_df = Tables(spark, folder).deliveries
    with stopping_at("/pair_months/"):
        store.merge(deliveries_df.where("txn_id < 1000"))
    store.merge(deliveries_df)
    store.merge(deliveries_df)
    assert_tables_equal(store.read(), expected["relationship_months"])
    assert store.changes_since(1).select("merge_action").distinct().collect() == [
        ("kept",)
    ]


def test_incremental_merge_scans_input_once_and_keeps_edge_case_rows(
    spark, models, output, tmp_path, monkeypatch
):
    # Synthetic test payments.
    initial_rows = [
        make_payment(1, "rent", 1, 2, "2024-01-05"),
        make_payment(2, None, 3, 4, "2024-01-06"),
    ]
    new_rows = [
        make_payment(3, "", 3, 4, "2024-01-31", amount=None),
        make_payment(4, None, 5, 5, "2024-02-01"),
    ]
    folder = make_input_folder(
        tmp_path / "tables",
        payments=[
            *initial_rows,
            *new_rows,
            make_payment(5, "rent", None, 2, "2024-02-02"),
        ]
        * 2,
    )
    store = PairMonthStore(output, models)
    deliveries_df = Tables(spark, folder).deliveries
    store.merge(deliveries_df.where("txn_id < 3"))

    rows_scanned = spark.sparkContext.accumulator(0)
    summarised_files = []
    count_rows_udf = udf(
        lambda _: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()

    def summarise_spy(payments, *args, **kwargs):
        summarised_files.extend(payments.inputFiles())
        return summarise(payments, *args, **kwargs)

    monkeypatch.setattr(pair_months, "summarise", summarise_spy)
    store.merge(deliveries_df.where(count_rows_udf("txn_id")))
    assert rows_scanned.value == 2 * len(initial_rows + new_rows)
    assert summarised_files and not any(
        "/batch=0/" in path for path in summarised_files
    )

    store.merge(deliveries_df.where("txn_id < 0"))
    assert_tables_equal(store.read(), SqlReference(folder)["relationship_months"])
    actions = dict(store.changes_since(1).select("sender_id", "merge_action").collect())
    assert actions == {1: "kept", 3: "updated", 5: "inserted"}


def test_restarted_enrichment_reuses_completed_months(
    spark, folder, expected, models, output
):
    store = EnrichedPayments(output, models, payments_per_batch=1200)
    with stopping_at("batch=1"):
        store.merge(Tables(spark, folder).deliveries)
    completed_df = store.read()
    assert 0 < completed_df.count() < expected["enrich_payments"].num_rows

    # Omit the toxicity scores of completed payments so that re-enriching any of them would fail.
    scores_df = spark.createDataFrame(expected["toxicity_scores"]).join(
        completed_df, "txn_id", "left_anti"
    )
    result_df = text.enrich_payments(
        spark, folder, output.path, {SignalFamily.TOXICITY: scores_df}
    )
    assert_tables_equal(result_df, expected["enrich_payments"])


def test_cached_descriptions_are_not_rescored_or_double_counted(
    spark, folder, expected, models, output
):
    class FailingToxicityModel:
        def toxicity(self, text):
            return Signal(
                results=dict.fromkeys(
                    TOXICITY_CLASSES, "double(raise_error('scored again'))"
                )
            )

    payments_df = Tables(spark, folder).payments
    first_txn_ids_df = payments_df.groupBy("tx_description").agg(
        F.min("txn_id").alias("txn_id")
    )
    DescriptionScoreStore(output, models).merge(
        payments_df.join(first_txn_ids_df, "txn_id", "left_semi")
    )
    store = DescriptionScoreStore(
        output, replace(models, toxicity=FailingToxicityModel())
    )
    store.merge(payments_df)
    store.merge(payments_df)
    assert_tables_equal(store.read(), expected["description_score_cache"])


def test_case_store_handles_out_of_order_and_duplicate_merges_and_applies_verdicts(
    spark, folder, expected, output
):
    alerts_df = spark.createDataFrame(expected["backfill_monthly_scores"]).where(
        "probability_abuse >= 0.5"
    )
    store = CaseStore(output)
    verdicts_df = Tables(spark, folder).verdicts
    for month in [202402, 202311, 202401, 202402, 202312]:
        store.merge(
            alerts_df.where(col("year_month") == month), verdicts_df.where("false")
        )
    store.record_verdicts(verdicts_df)
    assert_tables_equal(store.read(), expected["merge_case_register"])


def test_resumed_backfill_processes_only_missing_month(
    spark, folder, expected, output, caplog
):
    with stopping_at("batch=202312"):
        history.backfill_monthly_scores(spark, folder, output.path)
    assert "skipping 202302, 202307, 202309, 202310" in caplog.text
    completed_batches = BatchTable(output).batches()
    assert sorted(completed_batches) == [202311, 202401, 202402]

    assert_tables_equal(
        history.backfill_monthly_scores(spark, folder, output.path),
        expected["backfill_monthly_scores"],
    )
    assert completed_batches.items() < BatchTable(output).batches().items()
