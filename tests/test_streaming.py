"""Streaming jobs must match the batch result despite out-of-order data, duplicates, a crash and restarts."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from memowatch import Output, Tables
from memowatch.plans import live
from memowatch.session import MAX_BYTES_PER_TRIGGER
from memowatch.sources.tables import SCHEMAS
from memowatch.streaming.activity import DailyCounts
from tests.odd_rows import HEADER
from tests.support import (
    SMALL,
    assert_tables_equal,
    make_input_folder,
    make_payment,
    stopping_at,
)

# The table that each job writes last. A crash injected there happens after the other tables are written.
LAST_TABLE_BY_JOB = {
    "stream_prepare_payments": "quarantine",
    "stream_daily_counts": "counts",
    "stream_burst_windows": "windows",
    "stream_conversations": "conversations",
    "stream_hostile_alerts": "alerts",
    "stream_pair_alerts": "alerts",
    "stream_reply_matches": "matches",
    "stream_abuse_scores": "ranking",
}


def setup_stream_input(folder: str, path: Path, table: str) -> Path:
    """Symlink the tables of ``folder`` into ``path``, except ``table``, and return an empty source directory for it."""
    source_dir = path / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {table}:
        (path / f"{name}.parquet").symlink_to(Path(folder) / f"{name}.parquet")
    return source_dir


def split_with_overlap(folder: str) -> list:
    payments = pq.read_table(Path(folder) / "payments.parquet")
    indices = random.Random(3).sample(range(len(payments)), len(payments))
    return [
        payments.take(indices[: len(indices) * 3 // 5]),
        payments.take(indices[len(indices) * 2 // 5 :]),
    ]


@pytest.mark.parametrize("name", LAST_TABLE_BY_JOB)
def test_payment_streams_match_batch_after_crash_and_restart(
    spark, folder, expected, tmp_path, name
):
    source_dir, (first, second) = setup_stream_input(
        folder, tmp_path / "tables", "payments"
    ), split_with_overlap(folder)

    def run_job():
        return getattr(live, name)(spark, str(source_dir.parent), str(tmp_path / "job"))

    pq.write_table(first, source_dir / "first.parquet")
    run_job()
    pq.write_table(second, source_dir / "second.parquet")
    with stopping_at(f"/job/{LAST_TABLE_BY_JOB[name]}"):
        run_job()
    assert_tables_equal(run_job(), expected[name])


def test_streaming_ranking_preserves_scaling_of_months_outside_the_batch(
    spark, folder, expected, tmp_path
):
    source_dir = setup_stream_input(folder, tmp_path / "tables", "payments")
    payments = pq.read_table(Path(folder) / "payments.parquet")
    is_early = pc.field("tx_date") < datetime(2024, 1, 15)
    for i, part in enumerate([payments.filter(is_early), payments.filter(~is_early)]):
        pq.write_table(part, source_dir / f"{i}.parquet")
        ranking = live.stream_abuse_scores(
            spark, str(source_dir.parent), str(tmp_path / "job")
        )
    assert_tables_equal(ranking, expected["stream_abuse_scores"])


def test_backlog_is_split_into_micro_batches_without_dropping_late_data(
    spark, folder, expected, configure, tmp_path
):
    configure({MAX_BYTES_PER_TRIGGER: 1})
    source_dir = setup_stream_input(folder, tmp_path / "tables", "payments")
    job = DailyCounts(Output(spark, tmp_path / "job"))
    payments = pq.read_table(Path(folder) / "payments.parquet").sort_by("posted_at")
    # The oldest payments arrive months late, after the newest, and the last file redelivers every payment.
    for i, part in enumerate([payments[700:], payments[:700], payments]):
        pq.write_table(part, source_dir / f"{i}.parquet")
        os.utime(source_dir / f"{i}.parquet", (i, i))

    query = job.start(
        Tables(spark, source_dir.parent).stream("payments"), availableNow=True
    )
    query.awaitTermination()
    batches = [batch for batch in query.recentProgress if batch.numInputRows]
    assert len(batches) == 3
    assert not batches[-1].stateOperators
    assert_tables_equal(job.result(), expected["daily_counts"])


def test_stream_ignores_sibling_files_of_source_table(spark, tmp_path):
    input_dir = make_input_folder(
        tmp_path, payments=[make_payment(1, "rent", 1, 2, "2024-01-09")]
    )
    shutil.copyfile(Path(SMALL) / "payments.parquet", tmp_path / "payments.parquet.bak")
    assert live.stream_prepare_payments(spark, input_dir).count() == 1


def test_conversation_spans_month_boundary(spark, tmp_path):
    times = [
        "2023-12-31 23:20",
        "2023-12-31 23:45",
        "2024-01-01 00:15",
        "2024-01-01 00:46",
        "2024-01-31 23:59",
    ]
    rows = [
        make_payment(i, "", 1 + i % 2, 2 - i % 2, time) for i, time in enumerate(times)
    ]
    input_dir = make_input_folder(tmp_path, payments=rows)
    conversations = (
        live.stream_conversations(spark, input_dir).orderBy("started_at").collect()
    )
    assert [
        (row.payments_from_low, row.payments_from_high) for row in conversations
    ] == [(2, 1), (0, 1), (1, 0)]


def test_redelivered_uploads_are_loaded_once(spark, folder, expected, tmp_path):
    source_dir = setup_stream_input(folder, tmp_path / "tables", "upload_records")
    records = pq.read_table(f"{folder}/upload_records.parquet")
    for i, part in enumerate(
        [records.filter(pc.field("file_name") == "odd.csv"), records]
    ):
        pq.write_table(part, source_dir / f"{i}.parquet")
        ledger = live.stream_upload_folder(
            spark, str(source_dir.parent), str(tmp_path / "job")
        )
    assert_tables_equal(ledger, expected["stream_upload_folder"])


def test_ingests_csv_files_from_watched_folder(spark, folder, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for name, records in [
        ("first file.csv", ['"two\nlines",1,2,2024-01-09,5', "cut off"]),
        ("second.csv", []),
    ]:
        (source_dir / name).write_text("\n".join([HEADER, *records]))
        ledger = live.stream_upload_folder(
            spark, folder, str(tmp_path / "job"), files=str(source_dir)
        )
    assert [(row.accepted, row.rejected) for row in sorted(ledger.collect())] == [
        (1, 1),
        (0, 0),
    ]


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, folder, expected, tmp_path
):
    source_dir = setup_stream_input(folder, tmp_path / "tables", "payments")
    job = DailyCounts(Output(spark, tmp_path / "job"))
    original_conf = spark.conf.getAll
    query = job.start(Tables(spark, source_dir.parent).stream("payments"))
    try:
        for i, part in enumerate(split_with_overlap(folder)):
            pq.write_table(part, tmp_path / "arriving.parquet")
            (tmp_path / "arriving.parquet").rename(source_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(job.result(), expected["daily_counts"])
    assert spark.conf.getAll == original_conf
