"""Infer each file's date format independently, using all the dates in that file.

Records have ``file_name`` and a raw ``tx_date`` string. A *candidate* is a Spark pattern for the date part, which
may be followed by a space or ``T`` and ``HH:mm[:ss[.ffffff]]``. It *matches* a file if it parses every date in the
file as a valid date. A wrong guess would silently move payments to other months, so a file is rejected if two
matching candidates parse any of its dates differently. Empty dates are ignored.
"""

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)

from memowatch.errors import MemowatchError
from memowatch.functions.fragments import aggregate
from memowatch.operators.skew import join_skewed

log = logging.getLogger(__name__)

CANDIDATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd")
TIME_SUFFIX_PATTERN = (
    r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)


def infer_date_formats(
    records: DataFrame, candidates: Sequence[str] = CANDIDATE_FORMATS
) -> DataFrame:
    """Return one row per file with its record count (``records``), ``fitting_formats`` and ``outcome``.

    The outcome is 'accepted', with the first matching candidate as ``date_format``; 'ambiguous', with a date that
    parses in two ways as ``example``; or 'unreadable', with a date that the best candidate fails to parse.
    Identical dates are aggregated before the shuffle and parsed once, so any file reduces to a few hundred rows.
    """
    indices = range(len(candidates))
    date_counts = records.groupBy(
        "file_name", _extract_date_text().alias("day")
    ).count()
    parsed = date_counts.withColumns(
        {f"as_{n}": try_to_timestamp("day", lit(candidates[n])) for n in indices}
    )
    agg_exprs = {"records": "sum(count)"}
    agg_exprs |= {f"read_{n}": f"count(as_{n})" for n in indices}
    agg_exprs |= {
        f"missed_{n}": f"min(IF(day <> '' AND as_{n} IS NULL, day, NULL))"
        for n in indices
    }
    agg_exprs |= {
        f"disputed_{m}_{n}": f"min(IF(as_{m} <> as_{n}, day, NULL))"
        for m, n in combinations(indices, 2)
    }

    is_match = [isnull(f"missed_{n}") for n in indices]
    matching_formats = array_compact(array(*map(when, is_match, candidates)))
    ambiguous_dates = (
        when(is_match[m] & is_match[n], col(f"disputed_{m}_{n}"))
        for m, n in combinations(indices, 2)
    )
    parse_failures_sql = ", ".join(
        f"(read_{n} AS days, missed_{n} AS day)" for n in indices
    )
    example = coalesce(
        *ambiguous_dates, expr(f"array_max(array({parse_failures_sql})).day")
    )
    outcome_sql = "CASE WHEN example IS NULL THEN 'accepted' WHEN size(fitting) > 0 THEN 'ambiguous' ELSE 'unreadable' END"
    file_stats = aggregate(parsed, ["file_name"], agg_exprs).withColumns(
        {"fitting": matching_formats, "example": example}
    )
    return file_stats.selectExpr(
        "file_name",
        "records",
        "fitting AS fitting_formats",
        f"{outcome_sql} AS outcome",
        "IF(example IS NULL, get(fitting, 0), NULL) AS date_format",
        "example",
    )


def report_date_formats(formats: DataFrame) -> None:
    """Raise if any file is unreadable; otherwise log each file's outcome.

    ``formats`` is the materialised result of :func:`infer_date_formats`.
    """
    if row := formats.where("outcome = 'unreadable'").orderBy("file_name").first():
        raise MemowatchError(
            f"no candidate format fits all dates of {row.file_name}, such as {row.example}"
        )
    formats_to_log = (
        formats
        if log.isEnabledFor(logging.INFO)
        else formats.where("outcome = 'ambiguous'")
    )
    for row in formats_to_log.toLocalIterator():
        if row.date_format:
            log.info(f"reading the dates of {row.file_name} as {row.date_format}")
        else:
            possible_formats = " or ".join(row.fitting_formats)
            log.warning(
                f"refusing {row.file_name} ({row.records} records): {row.example} could be {possible_formats}"
            )


def with_inferred_dates(
    records: DataFrame,
    formats: DataFrame,
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Return the records of accepted files, with ``tx_date`` parsed as ``timestamp_ntz``. Empty dates become null."""
    accepted_formats = formats.where("outcome = 'accepted'").select(
        "file_name", "date_format"
    )
    parsed_date = when(_extract_date_text() == "", None)
    for candidate in candidates:
        parsed_date = parsed_date.when(
            col("date_format") == candidate,
            to_timestamp_ntz(_extract_date_text(), lit(candidate)),
        )
    time_suffix = regexp_extract(trim("tx_date"), TIME_SUFFIX_PATTERN, 0)
    timestamp = concat(parsed_date.cast("date").cast("string"), time_suffix).cast(
        "timestamp_ntz"
    )
    return (
        join_skewed(records, accepted_formats, ["file_name"])
        .withColumn("tx_date", timestamp)
        .select(records.columns)
    )


def _extract_date_text() -> Column:
    return regexp_replace(trim("tx_date"), TIME_SUFFIX_PATTERN, "")
