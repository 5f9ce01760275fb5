"""The case store: one case for each sender-receiver pair that has ever raised an alert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr

from memowatch.columns import PAIR_KEYS
from memowatch.operators.verdicts import with_label
from memowatch.sources.storage import BatchTable, Output


class CaseStore:
    """Stores each case with its set of alert months, so merges are idempotent and order-independent."""

    def __init__(self, output: Output):
        self._cases = BatchTable(output, key=PAIR_KEYS)

    def merge(self, alerts_df: DataFrame, verdicts_df: DataFrame) -> None:
        """Upsert a case for each pair in ``alerts_df``. An alert in a later month reopens a resolved case."""
        entries_df = alerts_df.selectExpr(
            *PAIR_KEYS,
            "array(year_month) AS months",
            "probability_abuse AS peak_probability",
        )
        existing_df = self._cases.read(touching=alerts_df.select(*PAIR_KEYS))
        if existing_df is not None:
            entries_df = entries_df.union(existing_df.select(*entries_df.columns))
        cases_df = entries_df.groupBy(*PAIR_KEYS).agg(
            expr("sort_array(array_distinct(flatten(collect_set(months)))) AS months"),
            expr("max(peak_probability) AS peak_probability"),
        )
        self._cases.write(self._cases.next_batch(), _with_status(cases_df, verdicts_df))

    def record_verdicts(self, verdicts_df: DataFrame) -> None:
        """Recompute case statuses from ``verdicts_df`` and write only the cases that changed."""
        cases_df = _with_status(
            self._cases.read().withColumnRenamed("status", "recorded"), verdicts_df
        )
        self._cases.write(
            self._cases.next_batch(),
            cases_df.where("status <> recorded").drop("recorded"),
        )

    def read(self) -> DataFrame:
        """Return one row per case with the range and count of its alert months, its peak probability and its status."""
        return self._cases.read().selectExpr(
            *PAIR_KEYS,
            "array_min(months) AS first_month",
            "array_max(months) AS last_month",
            "bigint(size(months)) AS alert_months",
            "peak_probability",
            "status",
        )


def _with_status(cases_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    labeled_df = with_label(
        cases_df.withColumn("year_month", array_max("months")), verdicts_df, "left"
    )
    status_expr = "CASE label WHEN 1 THEN 'confirmed' WHEN 0 THEN 'cleared' ELSE 'open' END AS status"
    return labeled_df.selectExpr(*cases_df.columns, status_expr)
