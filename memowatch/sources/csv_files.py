"""Read and write CSV files with headers (RFC 4180), preserving description text exactly."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv, monotonically_increasing_id

from memowatch.columns import PAIR_KEYS, PROBABILITY_COLUMNS, REQUIRED_COLUMNS
from memowatch.errors import MemowatchError
from memowatch.functions.csv_fields import LENIENT_FIELD_PATTERN
from memowatch.functions.text import null_to_empty
from memowatch.operators.date_formats import (
    infer_date_formats,
    report_date_formats,
    with_inferred_dates,
)
from memowatch.operators.ordered import before, with_running_in_slices
from memowatch.operators.prepare import normalize_payments
from memowatch.operators.uploads import validate_headers, extract_payment_fields
from memowatch.session import checkpoint
from memowatch.sources.csv_records import csv_records, read_csv_records
from memowatch.sources.single_file import write_single_file
from memowatch.sources.storage import Folder, Output

EXPORT_COLUMNS = [*PAIR_KEYS, "tx_date", "amount", "tx_description"]
# Cap the file size because most readers cannot split a multiline CSV file across tasks.
RECORDS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Options for reading exported files back. With enforceSchema off, a header mismatch is an error.
READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class CsvLayout:
    """The ID type and date format of a payments CSV file."""

    id_type: str = "bigint"
    date_format: str | None = None
    """A Spark datetime pattern. Defaults to ISO dates."""
    date_candidates: Sequence[str] = ()
    """Candidate date patterns for per-file format inference; see :mod:`memowatch.operators.date_formats`."""

    def __post_init__(self):
        if self.date_format and self.date_candidates:
            raise MemowatchError("either state the date format or have it inferred")


DEFAULT_LAYOUT = CsvLayout()


def write_csv(df: DataFrame, output: Output, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the current version of ``output`` and return its directory.

    External CSV readers are not aware of versions. Once the new version is committed, the files listed in
    previous versions' metadata are therefore renamed to ``_<name>.superseded``, which readers skip. Their
    content is preserved, and no other files are modified.
    """
    written_files = []
    with output.new_edition(
        schema=df.schema.jsonValue(), files=written_files
    ) as version_dir:
        df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).partitionBy(
            *partition_by
        ).csv(version_dir)
        written_files += Folder(output.spark, version_dir).names(
            "*/" * len(partition_by) + "*.csv"
        )
    for previous_dir, metadata in output.earlier_editions():
        for name in filter(previous_dir.has, metadata.get("files", [])):
            parent, separator, file_name = name.rpartition("/")
            previous_dir.rename(name, f"{parent}{separator}_{file_name}.superseded")
    return version_dir


def read_payments_csv(
    spark: SparkSession, path: str, layout: CsvLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read payments from a CSV file or directory, one payment per record.

    Column order and line endings may vary between files. A quote inside an unquoted field is treated as
    literal text. A malformed record fails the job, as does a non-empty ID or date that cannot be parsed.
    When date formats are inferred, each file's format is logged and ambiguous files are skipped with a warning.
    """
    with payment_fields(spark, path) as fields_df:
        typed_df = fields_df.withColumns(
            {name: _cast_id_strict(name, layout.id_type) for name in PAIR_KEYS}
        )
        if not layout.date_candidates:
            return normalize_payments(typed_df, layout.date_format)
        raw_df = checkpoint(
            typed_df.select(monotonically_increasing_id().alias("txn_id"), "*")
        )
    formats_df = checkpoint(infer_date_formats(raw_df, layout.date_candidates))
    report_date_formats(formats_df)
    # Checkpoint so that downstream filters and scans do not repeat the format lookup and date parsing.
    return checkpoint(
        with_inferred_dates(raw_df, formats_df, layout.date_candidates).drop(
            "file_name"
        )
    )


@contextmanager
def payment_fields(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield ``file_name`` and the five payment columns as strings. Materialize the result inside the context."""
    with csv_records(spark, path) as records:
        headers_df = checkpoint(validate_headers(records.headers))
        if invalid_header := headers_df.where("NOT header_valid").first():
            invalid_columns = ", ".join(
                invalid_header.missing_columns + invalid_header.doubled_columns
            )
            raise MemowatchError(
                f"missing from or doubled in the header of {invalid_header.file_name}: {invalid_columns}"
            )
        error_expr = (
            "raise_error(concat('malformed record ', record_no, ' of ', file_name))"
        )
        fields_df = extract_payment_fields(
            records.all.where("record <> ''"), headers_df, LENIENT_FIELD_PATTERN
        )
        validated_df = fields_df.withColumn(
            "tx_date", expr(f"IF(malformed, {error_expr}, tx_date)")
        )
        yield validated_df.select("file_name", *REQUIRED_COLUMNS)


def _cast_id_strict(name: str, id_type: str) -> Column:
    error_expr = f"raise_error(concat('unreadable {name}: ', {name}))"
    return expr(
        f"IF(trim({name}) <> '', coalesce(try_cast({name} AS {id_type}), {error_expr}), NULL)"
    )


def export_payments(prepared_df: DataFrame, output: Output) -> DataFrame:
    """Write the five payment columns partitioned by month, and return the data read back from the files."""
    export_df = prepared_df.select(*EXPORT_COLUMNS, "year_month")
    version_dir = write_csv(export_df, output, ["year_month"])
    stored_df = (
        output.spark.read.options(**READ_OPTIONS)
        .schema(export_df.schema)
        .csv(version_dir)
    )
    return stored_df.select(
        *PAIR_KEYS,
        "year_month",
        "tx_date",
        "amount",
        null_to_empty("tx_description").alias("tx_description"),
    )


def export_ranking(ranking_df: DataFrame, output: Output) -> DataFrame:
    """Write sorted scores and read them back, adding each record's 1-based ``position`` across the files."""
    scores_df = ranking_df.select(*PAIR_KEYS, *PROBABILITY_COLUMNS)
    stored_df = (
        output.spark.read.options(**READ_OPTIONS)
        .schema(scores_df.schema)
        .csv(write_csv(scores_df, output))
    )
    indexed_df = stored_df.selectExpr(
        "*",
        "0 AS ranking",
        "_metadata.file_name AS file",
        "monotonically_increasing_id() AS line",
    )
    numbered_df = with_running_in_slices(
        indexed_df,
        ["ranking"],
        ["line"],
        {"earlier": before("sum", "1")},
        slices=["file"],
    )
    return numbered_df.selectExpr(*scores_df.columns, "earlier + 1 AS position")


def export_ranking_file(ranking_df: DataFrame, path: str) -> DataFrame:
    """Like :func:`export_ranking`, but write the scores to a single file at ``path``."""
    scores_df = ranking_df.select(*PAIR_KEYS, *PROBABILITY_COLUMNS)
    write_single_file(scores_df, path, CSV_OPTIONS)
    records_df = read_csv_records(ranking_df.sparkSession, [path]).where(
        "record_no > 0"
    )
    parsed_record = from_csv(
        "record",
        scores_df.schema.toNullable().toDDL(),
        {"escape": '"', "mode": "FAILFAST"},
    )
    return records_df.withColumn("record", parsed_record).selectExpr(
        "record.*", "record_no AS position"
    )
