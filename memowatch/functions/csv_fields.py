"""Parsing of individual CSV records (RFC 4180).

``from_csv`` tolerates malformed quoting and requires one schema for all rows, neither of which suits uploads.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
STRICT_FIELD_PATTERN = rf'{OPEN_QUOTED_FIELD_PATTERN}"|[^",\r\n]*+'
# Matches most CSV parsers: a field that does not start with a quote ends only at a comma.
LENIENT_FIELD_PATTERN = rf'{OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+'
INTEGER_PATTERN = r"\A-?[0-9]++\z"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + rf"(?:[ T]{TIME_PATTERN})?\z"
)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.rlike(
        rf"\A(?:(?:{LENIENT_FIELD_PATTERN}),)*+{OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def is_complete_record(line: Column) -> Column:
    """Check whether all quoted fields in the line are properly closed."""
    return line.rlike(
        rf"\A(?:(?:{LENIENT_FIELD_PATTERN}),)*+(?:{LENIENT_FIELD_PATTERN})\r?\z"
    )


def split_raw_fields(record: Column, field: str = STRICT_FIELD_PATTERN) -> Column:
    """Split a record into fields, preserving quotes. Return null if any does not match the ``field`` pattern."""
    terminated = concat(record, lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:(?:{field}),)++\z")
    unquoted_fields = when(~record.rlike(r'["\r\n]'), split(record, ","))
    return unquoted_fields.when(
        is_well_formed, regexp_extract_all(terminated, lit(f"({field}),"), 1)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_raw_fields` field and unescape its doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_strict_id(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional ``HH:mm:ss[.ffffff]`` time, returning null if invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
