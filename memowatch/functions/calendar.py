"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Months are encoded as ``year * 100 + month`` (yyyyMM). This is not contiguous across year boundaries,
so arithmetic uses a month index, ``year * 12 + month - 1``.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    to_timestamp_ntz,
    trim,
    when,
)


def year_month(timestamp: Column | str) -> Column:
    """Return the month of a timestamp as a yyyyMM integer, e.g. 202402."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_index(month: Column) -> Column:
    """Convert a yyyyMM month to an index in which consecutive months differ by 1."""
    return (month / 100).cast("int") * 12 + month % 100 - 1


def month_from_index(index: Column) -> Column:
    """Convert a month index back to yyyyMM; the inverse of :func:`month_index`."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def shift_month(month: int, offset: int) -> int:
    """Add ``offset`` months to a yyyyMM month. The offset may be negative."""
    year, month_of_year = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + month_of_year + 1


def previous_months(month: int, count: int) -> list[int]:
    """Return the ``count`` months before ``month``, most recent first."""
    return [shift_month(month, -months_back) for months_back in range(1, count + 1)]


def first_day_of_month(month: int) -> date:
    return date(month // 100, month % 100, 1)


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal. A date without a time maps to the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def time_bucket(timestamp_col: str, duration: str) -> Column:
    """Return the tumbling-window index of ``timestamp_col`` for a duration such as ``'30 minutes'``."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {duration}"
    )


def interval(duration: str) -> Column:
    return expr(f"INTERVAL {duration}")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def parse_timestamp(raw_timestamp: Column, pattern: str | None = None) -> Column:
    """Parse timestamps using ``pattern`` (ISO by default). Blanks become null; unparseable values fail the job."""
    if pattern is None:
        parsed = raw_timestamp.try_cast("timestamp_ntz")
    else:
        parsed = to_timestamp_ntz(raw_timestamp, lit(pattern))
    parse_error = raise_error(concat(lit("unreadable tx_date: "), raw_timestamp))
    return when(trim(raw_timestamp) != "", coalesce(parsed, parse_error))
