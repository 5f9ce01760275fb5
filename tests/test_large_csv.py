"""Tests that a large CSV file is read in full while each task holds only one block at a time. Uses synthetic payments."""

from collections.abc import Callable
from datetime import datetime

import pytest

from memowatch.operators.date_formats import CANDIDATE_FORMATS
from memowatch.plans import intake
from memowatch.sources import csv_records
from memowatch.sources.csv_files import CsvLayout, read_payments_csv
from tests.odd_rows import HEADER
from tests.support import SMALL

NUM_RECORDS = 70_000
NUM_LINES = 2 * NUM_RECORDS


def write_large_csv(folder, default_date: str, last_date: str) -> str:
    """Write a CSV file of two-line records, so that some span a block boundary, and return its path."""
    dates = [default_date] * (NUM_RECORDS - 1) + [last_date]
    records = (f'"rent\n{i}",{i},2,{tx_date},5' for i, tx_date in enumerate(dates))
    (folder / "large.csv").write_text("\n".join([HEADER, *records]))
    return str(folder / "large.csv")


@pytest.fixture
def most_lines_held(monkeypatch, configure) -> Callable[[], int]:
    """Make a single task read the whole file, and return a callable that reports the line count of its largest block."""
    configure({"spark.sql.files.minPartitionNum": 1})
    original_classify = csv_records._classified_lines
    captured_dfs = []

    def classify_spy(*args):
        captured_dfs.append(original_classify(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(csv_records, "_classified_lines", classify_spy)
    return lambda: max(
        size
        for lines_df in captured_dfs
        for _, size in lines_df.groupBy("block").count().collect()
    )


def test_payments_with_inferred_date_format_are_read_in_blocks(
    spark, tmp_path, most_lines_held
):
    path = write_large_csv(tmp_path, "09/01/2024", "13/01/2024")
    date_counts_df = (
        read_payments_csv(spark, path, CsvLayout(date_candidates=CANDIDATE_FORMATS))
        .groupBy("tx_date")
        .count()
    )
    assert dict(date_counts_df.collect()) == {
        datetime(2024, 1, 9): NUM_RECORDS - 1,
        datetime(2024, 1, 13): 1,
    }
    assert most_lines_held() < NUM_LINES / 4


def test_date_format_inference_checks_all_records_in_blocks(
    spark, tmp_path, most_lines_held
):
    [report] = intake.file_date_formats(
        spark, SMALL, write_large_csv(tmp_path, "01/09/2024", "01/13/2024")
    ).collect()
    assert (report.records, report.outcome, report.date_format) == (
        NUM_RECORDS,
        "accepted",
        "MM/dd/yyyy",
    )
    assert most_lines_held() < NUM_LINES / 4


def test_multiline_descriptions_are_preserved_across_blocks(
    spark, tmp_path, most_lines_held
):
    payments = (
        read_payments_csv(spark, write_large_csv(tmp_path, "2024-01-09", "2024-01-13"))
        .toArrow()
        .sort_by("sender_id")
    )
    assert payments["tx_description"].to_pylist() == [
        f"rent\n{i}" for i in range(NUM_RECORDS)
    ]
    assert most_lines_held() < NUM_LINES / 4
