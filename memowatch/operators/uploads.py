"""Validation of uploaded CSV files, given as rows of ``file_name``, ``record_no`` and ``record``.

Record 0 of a file is its header. Each file may order its columns differently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    regexp_replace,
    transform,
    when,
)

from memowatch.columns import PAIR_KEYS, REQUIRED_COLUMNS
from memowatch.functions.amounts import parse_amount
from memowatch.functions.csv_fields import (
    STRICT_FIELD_PATTERN,
    split_raw_fields,
    parse_strict_id,
    parse_strict_timestamp,
    unquote,
)
from memowatch.functions.fragments import string_array
from memowatch.operators.skew import join_skewed
from memowatch.session import checkpoint

RECORD_KEYS = ["file_name", "record_no"]
BYTE_ORDER_MARK = "\ufeff"


def validate_headers(records: DataFrame) -> DataFrame:
    """Return one row per file with its header's validity, missing and duplicate columns, and column positions."""
    header = when(
        col("record_no") == 0, regexp_replace("record", rf"\A{BYTE_ORDER_MARK}", "")
    )
    required_sql = string_array(REQUIRED_COLUMNS)
    return (
        records.select("file_name", header.alias("header"))
        .distinct()
        .groupBy("file_name")
        .agg(
            coalesce(
                transform(split_raw_fields(F.max("header")), unquote), array()
            ).alias("names")
        )
        .selectExpr(
            "file_name",
            "size(names) AS width",
            f"transform({required_sql}, name -> int(array_position(names, name)) - 1) AS places",
            f"array_except({required_sql}, names) AS missing_columns",
            f"filter({required_sql}, name -> size(names) - size(array_remove(names, name)) > 1) AS doubled_columns",
        )
        .selectExpr(
            "*", "size(missing_columns) + size(doubled_columns) = 0 AS header_valid"
        )
    )


def extract_payment_fields(
    records: DataFrame, headers: DataFrame, pattern: str = STRICT_FIELD_PATTERN
) -> DataFrame:
    """Extract the five payment columns as unquoted strings from the data records of the files in ``headers``."""

    def extract_field(name: str) -> Column:
        return unquote(expr(f"get(fields, places[{REQUIRED_COLUMNS.index(name)}])"))

    layouts = headers.select("file_name", "header_valid", "width", "places")
    return (
        join_skewed(records.where("record_no <> 0"), layouts, ["file_name"])
        .withColumn("fields", split_raw_fields(col("record"), pattern))
        .withColumns({name: extract_field(name) for name in REQUIRED_COLUMNS})
        .withColumn("malformed", expr("fields IS NULL OR size(fields) <> width"))
    )


def validate_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data records of the files in ``headers`` into typed columns, with a rejection ``reason`` if invalid.

    The result is checkpointed; a filter on ``reason`` would otherwise reparse each record for every condition.
    """
    reason_sql = """CASE WHEN NOT header_valid THEN 'bad_header'
                     WHEN malformed THEN 'malformed'
                     WHEN sender_id IS NULL OR receiver_id IS NULL THEN 'bad_party'
                     WHEN tx_date IS NULL THEN 'bad_date' END"""
    return checkpoint(
        extract_payment_fields(records, headers)
        .withColumns({name: parse_strict_id(col(name)) for name in PAIR_KEYS})
        .withColumns(
            {
                "tx_date": parse_strict_timestamp(col("tx_date")),
                "amount": parse_amount(col("amount")),
            }
        )
        .selectExpr(
            *RECORD_KEYS, "record", *REQUIRED_COLUMNS, f"{reason_sql} AS reason"
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid payments from the output of :func:`validate_records`."""
    return validated_df.where("reason IS NULL").select(*RECORD_KEYS, *REQUIRED_COLUMNS)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records as uploaded, with their rejection reasons."""
    return validated_df.where("reason IS NOT NULL").select(
        *RECORD_KEYS, "reason", "record"
    )


def build_ledger_entries(headers: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Summarize the validation results for each file, including header-only files."""
    counts = validated_df.groupBy("file_name").agg(
        expr("count(*) AS data_records"),
        expr("count_if(reason IS NULL) AS accepted"),
        expr("count(reason) AS rejected"),
        expr("min(IF(reason IS NULL, tx_date, NULL)) AS first_tx_date"),
        expr("max(IF(reason IS NULL, tx_date, NULL)) AS last_tx_date"),
    )
    files = headers.select(
        "file_name", "header_valid", "missing_columns", "doubled_columns"
    )
    return files.join(counts, "file_name", "left").fillna(
        0, ["data_records", "accepted", "rejected"]
    )
