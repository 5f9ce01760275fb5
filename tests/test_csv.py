"""Tests for CSV input and output and the CLI. All payments are synthetic test data."""

import csv
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from memowatch import Output, Tables, load_classifier
from memowatch.cli import discover_jobs, main
from memowatch.errors import MemowatchError
from memowatch.plans import intake
from memowatch.session import MAX_BROADCAST_ROWS
from memowatch.sources import csv_records
from memowatch.sources.csv_files import CsvLayout, read_payments_csv
from memowatch.sources.csv_records import read_csv_records
from memowatch.stores.uploads import UploadStore
from tests.odd_rows import HEADER
from tests.support import SMALL, make_input_folder, make_payment

TEXTS = [
    " a, b ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "a\nb",
    "\r",
    "\n",
    "\t",
    "NULL",
    "#1",
    "\0",
    "\ufeffé😀",
]


def write_csv_file(path: Path, rows: list[list], **dialect) -> str:
    with path.open("w", newline="", encoding=dialect.pop("encoding", "utf-8")) as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def read_csv_files(folder: str) -> list[list[str]]:
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


@pytest.fixture(params=["whole files", "split files"])
def file_size(request, monkeypatch, configure):
    """Run a test once with each file in a single block, and once with files split into blocks of a few lines."""
    if request.param == "split files":
        monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 3)
        configure({"spark.sql.files.maxPartitionBytes": 100})


@pytest.mark.usefixtures("file_size")
@pytest.mark.parametrize(
    ("ending", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_reads_columns_by_name_and_preserves_special_characters(
    spark, tmp_path, ending, encoding
):
    rows = [
        ["channel", "amount", "tx_date", "receiver_id", "sender_id", "tx_description"]
    ]
    rows += [
        ["web", "1,000", "2024-01-09T08:30:00", 2, sender_id, text]
        for sender_id, text in enumerate(TEXTS)
    ]
    path = write_csv_file(
        tmp_path / "in.csv", [*rows, rows[-1]], lineterminator=ending, encoding=encoding
    )
    payments = read_payments_csv(spark, path).orderBy("sender_id").collect()
    assert [row.tx_description for row in payments] == [*TEXTS, TEXTS[-1]]
    assert len({row.txn_id for row in payments}) == len(payments)
    for row in payments:
        assert (row.receiver_id, row.tx_date, row.amount) == (
            2,
            datetime(2024, 1, 9, 8, 30),
            "1,000",
        )


def test_reads_custom_id_type_and_date_format(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "in.csv",
        [HEADER.split(","), ["rent", "ann", "bob", "09/01/2024", "5"]],
    )
    row = read_payments_csv(spark, path, CsvLayout("string", "dd/MM/yyyy")).first()
    assert (row.sender_id, row.tx_date, row.amount) == (
        "ann",
        datetime(2024, 1, 9),
        "5",
    )


@pytest.mark.usefixtures("file_size")
@pytest.mark.parametrize(
    ("record", "message"),
    [
        (["rent", 1, 2, "yesterday", 5], "unreadable tx_date: yesterday"),
        (["rent", "ann", 2, "", 5], "unreadable sender_id"),
        (["rent", 1, 2], "in.csv"),
    ],
)
def test_unparseable_values_fail_the_job(spark, tmp_path, record, message):
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        read_payments_csv(
            spark, write_csv_file(tmp_path / "in.csv", [HEADER.split(","), record])
        )


@pytest.mark.usefixtures("file_size")
def test_missing_column_raises_with_column_name(spark, tmp_path):
    with pytest.raises(MemowatchError, match="amount"):
        read_payments_csv(
            spark, write_csv_file(tmp_path / "in.csv", [HEADER.split(",")[:-1]])
        )


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    output = str(tmp_path / "export")
    intake.export_payments_csv(spark, SMALL, output)
    unmanaged_file = tmp_path / "export/edition=1/_notes.txt"
    unmanaged_file.write_text("not written by the library")
    rows = [
        make_payment(i, text, i, 2, "2024-01-09 08:30:00.000001")
        for i, text in enumerate([*TEXTS, ""])
    ]
    exported = intake.export_payments_csv(
        spark, make_input_folder(tmp_path / "tables", payments=rows), output
    ).collect()
    assert sorted(row.tx_description for row in exported) == sorted([*TEXTS, ""])
    assert {row.tx_date.microsecond for row in exported} == {1}

    current_path = Output(spark, output).current()
    assert [path.name for path in Path(current_path).glob("year_month=*")] == [
        "year_month=202401"
    ]
    assert spark.read.options(header=True, multiLine=True, escape='"').csv(
        output
    ).count() == len(rows)
    assert unmanaged_file.read_text() == "not written by the library"
    header, *records = read_csv_files(output)
    assert header == ["sender_id", "receiver_id", "tx_date", "amount", "tx_description"]
    assert sorted(record[-1] for record in records) == sorted([*TEXTS, ""])


def test_reads_multiline_records_across_partition_boundaries(
    spark, tmp_path, configure
):
    records = [
        HEADER,
        *(f'"line\r\n""{i}""\n\nend",1,2,2024-01-09,5' for i in range(300)),
        "",
        '"cut off',
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(records).encode())
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    actual = (
        read_csv_records(spark, str(tmp_path)).select("record_no", "record").collect()
    )
    assert sorted(map(tuple, actual)) == list(enumerate(records))
    assert intake.ingest_uploads(spark, SMALL, files=str(tmp_path)).count() == 300


@pytest.mark.usefixtures("file_size")
@pytest.mark.parametrize("text", ['5" nail', '"never closed'])
def test_unbalanced_quote_quarantines_only_the_malformed_record(spark, tmp_path, text):
    # Synthetic file whose second data record is deliberately malformed.
    descriptions = [
        "rent",
        text,
        *["rent"] * 90,
        '"a, b"',
        '"two\nlines"',
        *["rent"] * 8,
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(
            [
                HEADER,
                *(f"{description},1,2,2024-01-09,5" for description in descriptions),
            ]
        )
    )
    output = Output(spark, tmp_path / "uploads")
    assert (
        intake.ingest_uploads(
            spark, SMALL, output.path, files=str(tmp_path / "in.csv")
        ).count()
        == 101
    )
    assert [
        (row.record_no, row.reason)
        for row in UploadStore(output).quarantine().collect()
    ] == [(2, "malformed")]


@pytest.mark.usefixtures("file_size")
def test_column_order_and_line_ending_can_differ_per_file(spark, tmp_path):
    columns = HEADER.split(",")
    values = ['5" nail', "1", "2", "2024-01-09", "5"]
    (tmp_path / "a.csv").write_bytes(
        f"{','.join(columns)}\n{','.join(values)}\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(
        f"{','.join(columns[::-1])}\r\n{','.join(values[::-1])}\r\n\r\n".encode()
    )
    payments = read_payments_csv(spark, str(tmp_path)).drop("txn_id").collect()
    assert payments == [('5" nail', 1, 2, datetime(2024, 1, 9), "5")] * 2


def split_records_reference(content: str) -> list[str]:
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
    return [
        record.removesuffix("\r")
        for record in re.findall(
            rf"((?:{field_pattern},)*{field_pattern}\r?|[^\n]*)\n", content
        )
    ]


@pytest.mark.usefixtures("file_size")
@pytest.mark.parametrize("broadcast_rows", [1, 1_000_000])
def test_record_splitting_matches_single_pass_reference_on_random_input(
    spark, tmp_path, configure, broadcast_rows
):
    configure(
        {MAX_BROADCAST_ROWS: broadcast_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rng = random.Random(broadcast_rows)
    content = (
        "".join(rng.choices(['"', ',"', '",', ",", "\n", "\n", "\r\n", "a"], k=1500))
        + "\n"
    )
    (tmp_path / "noise.csv").write_bytes(content.encode())
    actual = (
        read_csv_records(spark, str(tmp_path)).select("record_no", "record").collect()
    )
    assert sorted(map(tuple, actual)) == list(
        enumerate(split_records_reference(content))
    )


def test_score_command(spark, tmp_path, capsys):
    rows = [
        HEADER.split(","),
        ["you worthless idiot", 1, 2, "2023-03-01", "0.01"],
        ["rent", 3, 4, "2023-03-02", "900"],
        ["no sender", "", 4, "2023-03-02", "900"],
        ["rent", 5, 6, "2024-03-02", "900"],
    ]
    command = [
        "score",
        "-i",
        write_csv_file(tmp_path / "in.csv", rows),
        "-o",
        str(tmp_path / "out"),
        "-t",
        SMALL,
    ]
    main([*command, "-sm", "3", "-sy", "2023", "-l", "0", "-m", "short"])
    header, *records = read_csv_files(capsys.readouterr().out.strip())
    assert header == [
        "sender_id",
        "receiver_id",
        "probability_non_abuse",
        "probability_abuse",
    ]
    assert [record[:2] for record in records] == [["1", "2"], ["3", "4"]]

    with pytest.raises(SystemExit):
        main(command)
    assert "no payments in 202402, 202401" in capsys.readouterr().err


def test_run_and_jobs_commands(spark, tmp_path, capsys):
    main(
        [
            "run",
            "prepare_payments",
            f"output={tmp_path / 'kept'}",
            "-t",
            SMALL,
            "-r",
            str(tmp_path / "result"),
        ]
    )
    assert (
        Output(spark, tmp_path / "result").read().count()
        == Output(spark, tmp_path / "kept/prepared").read().count()
    )
    capsys.readouterr()
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())


def test_export_command_writes_loadable_model(spark, tmp_path, capsys):
    main(["export", "-m", "short", "-o", str(tmp_path), "-t", SMALL])
    exported = load_classifier(spark, capsys.readouterr().out.strip())
    assert list(exported.inputs) == Tables(spark, SMALL).classifier("short").inputs


def test_jobs_command_prints_job_usage(capsys):
    main(["jobs", "score_csv_long"])
    assert capsys.readouterr().out.startswith(
        "score_csv_long source=... [output=None]\nThe default command"
    )


@pytest.mark.parametrize(
    ("settings", "named"), [([], "source"), (["source=in.csv", "colour=red"], "colour")]
)
def test_run_command_reports_missing_and_unknown_arguments(capsys, settings, named):
    with pytest.raises(SystemExit):
        main(["run", "score_csv_long", *settings, "-t", SMALL])
    assert f"'{named}'" in capsys.readouterr().err
