"""Tests for date format inference, literal file names and single-file output. All payments are synthetic test data."""

import csv
import logging
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from memowatch.cli import main
from memowatch.errors import MemowatchError
from memowatch.operators.date_formats import CANDIDATE_FORMATS
from memowatch.operators.prepare import usable_deliveries
from memowatch.operators.scoring import sort_by_score
from memowatch.plans import intake, live
from memowatch.sources import csv_records
from memowatch.sources.csv_files import (
    CsvLayout,
    export_ranking_file,
    read_payments_csv,
)
from tests.odd_rows import HEADER
from tests.support import SMALL, get_physical_plan

INFERRED_DATE_LAYOUT = CsvLayout(date_candidates=CANDIDATE_FORMATS)
# File name -> (dates, expected outcome, expected format). 02:15 on 1 October is in the test time zone's DST gap.
DATE_FORMAT_CASES = {
    "iso": (["2023-10-01T02:15:00.25", "", " 2024-02-29 "], "accepted", "yyyy-MM-dd"),
    "day first": (
        ["01/02/2024 08:30"] * 300 + ["13/02/2024 08:30:01"],
        "accepted",
        "dd/MM/yyyy",
    ),
    "month first": (["01/02/2024", "02/29/2024"], "accepted", "MM/dd/yyyy"),
    "compact": (["20240203 23:59:59"], "accepted", "yyyyMMdd"),
    "either way": (["02/02/2024"], "accepted", "dd/MM/yyyy"),
    "undated": ([""], "accepted", "yyyy-MM-dd"),
    "ambiguous": (["02/02/2024", "03/04/2024"], "ambiguous", None),
}


def write_export(path: Path, dates: list[str], sender_id: int = 1) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([HEADER, *(f"rent,{sender_id},9,{tx_date},5" for tx_date in dates)])
    )


@pytest.fixture
def exports(tmp_path) -> Path:
    for sender_id, (name, (dates, *_)) in enumerate(DATE_FORMAT_CASES.items()):
        write_export(tmp_path / "exports" / f"{name}.csv", dates, sender_id)
    return tmp_path / "exports"


def test_infers_date_format_per_file_from_all_records(spark, configure, exports):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    report = intake.file_date_formats(spark, SMALL, str(exports)).collect()
    actual = {
        Path(unquote(row.file_name)).stem: (row.records, row.outcome, row.date_format)
        for row in report
    }
    assert actual == {
        name: (len(dates), *expected_result)
        for name, (dates, *expected_result) in DATE_FORMAT_CASES.items()
    }


def test_loads_mixed_date_formats_and_skips_and_logs_ambiguous_file(
    spark, exports, caplog
):
    caplog.set_level(logging.INFO, "memowatch")
    assert {
        (row.sender_id, row.tx_date)
        for row in read_payments_csv(
            spark, str(exports), INFERRED_DATE_LAYOUT
        ).collect()
    } == {
        (0, datetime(2023, 10, 1, 2, 15, 0, 250_000)),
        (0, None),
        (0, datetime(2024, 2, 29)),
        (1, datetime(2024, 2, 1, 8, 30)),
        (1, datetime(2024, 2, 13, 8, 30, 1)),
        (2, datetime(2024, 1, 2)),
        (2, datetime(2024, 2, 29)),
        (3, datetime(2024, 2, 3, 23, 59, 59)),
        (4, datetime(2024, 2, 2)),
        (5, None),
    }
    assert (
        "ambiguous.csv (2 records): 03/04/2024 could be dd/MM/yyyy or MM/dd/yyyy"
        in caplog.text
    )
    assert "compact.csv as yyyyMMdd" in caplog.text


def test_inferred_dates_are_parsed_once_and_edge_case_records_are_preserved(
    spark, tmp_path
):
    records = ["rent,1,9,13/02/2024,5"] * 2 + [
        ",2,9,14/02/2024 08:30,",
        "",
        "rent,,9,15/02/2024,5",
        "rent,3,9,,5",
    ]
    (tmp_path / "odd.csv").write_text("\n".join([HEADER, *records]))
    write_export(tmp_path / "empty.csv", [])
    payments = read_payments_csv(spark, str(tmp_path), INFERRED_DATE_LAYOUT)
    valid_df = usable_deliveries(payments).select(
        "sender_id", "tx_date", "tx_description"
    )
    plan = get_physical_plan(valid_df)
    assert "Join" not in plan and "dd/MM/yyyy" not in plan
    assert payments.select("txn_id").distinct().count() == 5
    rent_row = (1, datetime(2024, 2, 13), "rent")
    blank_row = (2, datetime(2024, 2, 14, 8, 30), "")
    assert sorted(valid_df.collect()) == [rent_row, rent_row, blank_row]


@pytest.mark.parametrize(
    "dates",
    [["13/01/2024", "01/13/2024"], ["2024-01-01", "2023-02-29"], ["20240101 24:00:00"]],
)
def test_raises_when_no_candidate_date_format_matches(spark, exports, dates):
    write_export(exports / "wrong.csv", dates)
    with pytest.raises(
        MemowatchError, match="no candidate format fits all dates of .*wrong.csv"
    ):
        read_payments_csv(spark, str(exports), INFERRED_DATE_LAYOUT)


def test_score_command_infers_dates_and_writes_single_file(spark, exports, tmp_path):
    output = tmp_path / "out" / "ranking [1].csv"
    command = [
        "score",
        "-i",
        str(exports),
        "-t",
        SMALL,
        "-l",
        "0",
        "-m",
        "short",
        "--infer-dates",
        "--one-file",
    ]
    main([*command, "-o", str(output)])
    assert sorted(
        row["sender_id"] for row in csv.DictReader(output.read_text().splitlines())
    ) == list("01234")
    with pytest.raises(SystemExit):
        main([*command, "-o", str(exports)])


def test_merges_part_files_into_sorted_file_and_backs_up_previous_output(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 40,
        }
    )
    id_exprs = ["concat('a,\"', id, '\\n') AS sender_id", "' b' AS receiver_id"]
    scores = spark.range(1000).selectExpr(
        *id_exprs, "0D AS probability_non_abuse", "id / 1000 AS probability_abuse"
    )
    (path := tmp_path / "ranking.csv").write_text("earlier")
    actual = (
        export_ranking_file(sort_by_score(scores), f"viewfs://remote{path}")
        .orderBy("position")
        .collect()
    )
    expected_rows = [
        (f'a,"{n}\n', " b", 0.0, n / 1000, 1000 - n) for n in reversed(range(1000))
    ]
    assert actual == expected_rows
    with path.open(newline="") as file:
        assert list(csv.reader(file)) == [
            scores.columns,
            *([*map(str, row[:4])] for row in expected_rows),
        ]

    assert export_ranking_file(scores.limit(0), str(path)).isEmpty()
    assert path.read_text() == ",".join(scores.columns) + "\n"
    assert (tmp_path / "_ranking.csv.1.superseded").read_text() == "earlier"
    assert len(list(tmp_path.glob("[!.]*"))) == 3


def test_glob_characters_in_file_names_are_literal_across_restarts(spark, tmp_path):
    inbox, record_counts = tmp_path / "inbox [a]", {}
    for names in (
        ["upload[1].csv", "upload1.csv"],
        ["a{b}.csv", "*.csv", "upload?.csv", "100% \\ sure.csv"],
    ):
        for name in names:
            record_counts[name] = len(record_counts) + 1
            write_export(inbox / name, ["2024-01-09"] * record_counts[name])
        ingestion_log = live.stream_upload_folder(
            spark, SMALL, str(tmp_path / "job"), files=str(inbox)
        ).collect()
        assert sorted(
            (unquote(Path(row.file_name).name), row.accepted) for row in ingestion_log
        ) == sorted(record_counts.items())
    assert read_payments_csv(spark, str(inbox / "upload[1].csv")).count() == 1
    assert read_payments_csv(spark, str(tmp_path / "inbox*" / "a*.csv")).count() == 3


@pytest.mark.parametrize(
    ("longest", "further_scans"), [(4096, [False]), (30, [True, False])]
)
def test_third_file_scan_runs_only_for_long_records(
    spark, monkeypatch, tmp_path, longest, further_scans
):
    scans = []
    original_cut = csv_records.CsvRecords._cut

    def spy_cut(records, states, at_edges):
        scans.append(at_edges)
        return original_cut(records, states, at_edges)

    monkeypatch.setattr(csv_records.CsvRecords, "_cut", spy_cut)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 3)
    monkeypatch.setattr(csv_records, "LONGEST_SUMMARISED_RECORD", longest)
    records = [
        HEADER,
        *(f'"{"line\n" * num_lines}",1,2,2024-01-09,5' for num_lines in range(12)),
    ]
    (tmp_path / "in.csv").write_text("\n".join(records))
    actual = (
        csv_records.read_csv_records(spark, str(tmp_path))
        .select("record_no", "record")
        .collect()
    )
    assert sorted(actual) == list(enumerate(records)) and scans == further_scans
