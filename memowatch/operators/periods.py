"""Resolve the scoring period and report on the data it excludes."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit

from memowatch.columns import PAIR_KEYS, PAIR_MONTH_KEYS
from memowatch.errors import EmptyPeriodError, MemowatchError
from memowatch.functions.calendar import (
    first_day_of_month,
    month_from_index,
    month_index,
    previous_months,
    shift_month,
)
from memowatch.operators.prepare import deduplicate_payments
from memowatch.session import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Period:
    """A scoring month and the ``lag`` calendar months before it."""

    year_month: int
    lag: int

    @property
    def months(self) -> list[int]:
        """The scoring month followed by the lag months, most recent first."""
        return [self.year_month, *previous_months(self.year_month, self.lag)]

    @property
    def first_month(self) -> int:
        return shift_month(self.year_month, -self.lag)

    def is_covered_by(self, months: Collection[int]) -> bool:
        return all(month in months for month in self.months)

    def payments_outside(self, monthly_counts: Mapping[int, int]) -> tuple[int, int]:
        """Return the number of payments before and after the period."""
        before = sum(
            count for month, count in monthly_counts.items() if month < self.first_month
        )
        after = sum(
            count for month, count in monthly_counts.items() if month > self.year_month
        )
        return before, after

    def warn_of_payments_outside(self, monthly_counts: Mapping[int, int]) -> None:
        before, after = self.payments_outside(monthly_counts)
        if before or after:
            log.warning(
                f"{before + after} payments lie outside {self.first_month} to {self.year_month} "
                f"({before} before, {after} after); only pairs active in {self.year_month} are scored"
            )


@dataclass(frozen=True)
class Request:
    """A scoring request. An omitted month or year defaults to that of the latest matching month."""

    score_month: int | None = None
    score_year: int | None = None
    lag: int = 2

    def __post_init__(self):
        if self.score_month is not None and self.score_month not in range(1, 13):
            raise MemowatchError(
                f"score_month must be an integer from 1 to 12, not {self.score_month!r}"
            )
        if self.score_year is not None and self.score_year not in range(1, 10000):
            raise MemowatchError(
                f"score_year must be an integer year, not {self.score_year!r}"
            )
        if not isinstance(self.lag, int) or self.lag < 0:
            raise MemowatchError(
                f"lag must be an integer of 0 or more, not {self.lag!r}"
            )

    def latest_match(self, months: Collection[int]) -> Period | None:
        matches = [
            month
            for month in months
            if self.score_month in (None, month % 100)
            and self.score_year in (None, month // 100)
        ]
        return Period(max(matches), self.lag) if matches else None

    def resolve(self, months: Collection[int]) -> Period:
        """Return the period to score. All of its months must be in ``months``, the months that have payments."""
        period = self.latest_match(months)
        if period is None:
            raise EmptyPeriodError(
                f"no payments match score_month={self.score_month}, score_year={self.score_year}"
            )
        missing_months = [str(month) for month in period.months if month not in months]
        if missing_months:
            raise EmptyPeriodError(
                f"cannot score {period.year_month} with lag {self.lag}: no payments in {', '.join(missing_months)}"
            )
        return period


def list_months(df: DataFrame) -> list[int]:
    """Return the distinct ``year_month`` values in ascending order."""
    return sorted(
        row.year_month for row in df.select("year_month").distinct().collect()
    )


def count_payments_by_month(deliveries: DataFrame) -> dict[int, int]:
    """Count deduplicated payments per month."""
    return dict(
        deduplicate_payments(deliveries, "year_month")
        .groupBy("year_month")
        .count()
        .collect()
    )


def get_scorable_months(months: Collection[int], lag: int) -> list[int]:
    """Return the months whose ``lag`` preceding months are also in ``months``."""
    return sorted(month for month in months if Period(month, lag).is_covered_by(months))


def audit_windows(deliveries: DataFrame, requests: Mapping[str, Request]) -> DataFrame:
    """Report the window and the excluded payment and pair counts for each request that matches a month."""
    monthly_counts = count_payments_by_month(deliveries)
    periods = {
        name: period
        for name, request in requests.items()
        if (period := request.latest_match(monthly_counts))
    }
    scoring_months = {period.year_month for period in periods.values()}
    activity_flags = [expr(f"any(year_month = {m}) AS in_{m}") for m in scoring_months]
    pair_activity = deliveries.groupBy(*PAIR_KEYS).agg(F.count("*"), *activity_flags)
    unscored_counts = pair_activity.agg(
        F.count("*"), *(expr(f"count_if(NOT in_{m}) AS in_{m}") for m in scoring_months)
    ).first()

    rows = []
    for name, period in periods.items():
        period.warn_of_payments_outside(monthly_counts)
        before, after = period.payments_outside(monthly_counts)
        window = first_day_of_month(period.first_month), first_day_of_month(
            shift_month(period.year_month, 1)
        )
        inside = sum(monthly_counts.values()) - before - after
        rows.append(
            (
                name,
                period.year_month,
                *window,
                before,
                inside,
                after,
                unscored_counts[f"in_{period.year_month}"],
            )
        )
    schema = """request string, year_month int, window_start date, window_end date,
        payments_before bigint, payments_inside bigint, payments_after bigint, pairs_unscored bigint"""
    return create_local_dataframe(deliveries.sparkSession, rows, schema)


def compute_monthly_coverage(deliveries: DataFrame) -> DataFrame:
    """Return counts and the maximum usable lag for every month from the first payment to the last, including gaps."""
    pair_counts = (
        deduplicate_payments(deliveries, *PAIR_MONTH_KEYS)
        .groupBy(*PAIR_MONTH_KEYS)
        .count()
    )
    monthly_counts = pair_counts.groupBy(
        month_index(col("year_month")).alias("filled")
    ).agg(F.sum("count").alias("payments"), F.count("*").alias("pairs"))
    # A single-partition window is safe here: there is only one row per calendar month.
    month_window = Window.partitionBy(lit(0)).orderBy("filled")
    is_run_start = ~F.lag("filled").over(month_window).eqNullSafe(col("filled") - 1)
    calendar = (
        monthly_counts.withColumns(
            {
                "starts_run": is_run_start,
                "next_filled": lead("filled").over(month_window),
            }
        )
        .withColumn(
            "run_start", expr("max(IF(starts_run, filled, NULL))").over(month_window)
        )
        .withColumn(
            "month",
            expr("explode(sequence(filled, coalesce(next_filled - 1, filled)))"),
        )
    )
    return calendar.select(
        month_from_index(col("month")).alias("year_month"),
        month_from_index(col("month") - 1).alias("previous_month"),
        expr("IF(month = filled, payments, 0) AS payments"),
        expr("IF(month = filled, pairs, 0) AS pairs"),
        expr("IF(month = filled, month - run_start, NULL) AS max_lag"),
    )
