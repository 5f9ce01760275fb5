"""Emotion rates and min-max scaling of pair-month features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from memowatch.columns import EMOTION_FEATURES, MONTHLY_FEATURES
from memowatch.errors import require_columns
from memowatch.functions.fragments import aggregate, double_literal
from memowatch.session import create_local_dataframe

# Classifiers expect joy_max as an unscaled rate: either 0 or 1 / number of payments.
SCALED_FEATURES = [name for name in MONTHLY_FEATURES if name != "joy_max"]
# A smaller range is floating-point noise, which scaling would amplify to the full [0, 1] interval.
CONSTANT_RANGE_TOLERANCE = 1e-12
STATISTICS_SCHEMA = "feature string, min_value double, max_value double, fitted_rows bigint, is_constant boolean"


def unscaled(feature: str) -> str:
    """Return the SQL expression for a feature before scaling, with emotion counts converted to per-payment rates."""
    return (
        f"({feature} / num_trans_sum)"
        if feature in EMOTION_FEATURES
        else f"double({feature})"
    )


def with_emotion_rates(pair_months: DataFrame) -> DataFrame:
    """Divide the emotion features by the number of payments, keeping their column names."""
    return pair_months.withColumns(
        {name: expr(unscaled(name)) for name in EMOTION_FEATURES}
    )


@dataclass(frozen=True)
class Scale:
    """Min-max scaler holding each feature's bounds, fitted on ``fitted_rows`` pair-months."""

    bounds: Mapping[str, tuple[float, float]]
    fitted_rows: int

    @classmethod
    def fit(cls, pair_months: DataFrame) -> "Scale":
        return cls.from_extremes(compute_monthly_min_max(pair_months).collect())

    @classmethod
    def from_extremes(cls, min_max_rows: Sequence[Row]) -> "Scale":
        """Merge rows from :func:`compute_monthly_min_max` into one scaler covering all their months."""
        bounds = {}
        for row in sorted(min_max_rows, key=lambda row: row.feature_no):
            name = SCALED_FEATURES[row.feature_no]
            low, high = bounds.get(name, (row.low, row.high))
            bounds[name] = min(low, row.low), max(high, row.high)
        return cls(
            bounds,
            fitted_rows=sum(
                {row.year_month: row.pairs for row in min_max_rows}.values()
            ),
        )

    @classmethod
    def from_table(cls, statistics: DataFrame) -> "Scale":
        """Load a scaler from the output of :meth:`to_table`, which must cover every scaled feature."""
        rows = statistics.where(col("feature").isin(SCALED_FEATURES)).dropna().collect()
        bounds = {row.feature: (row.min_value, row.max_value) for row in rows}
        require_columns(bounds, SCALED_FEATURES, "the scaling statistics")
        return cls(bounds, rows[0].fitted_rows)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *self.bounds[name], self.fitted_rows, self.is_constant(name))
            for name in self.bounds
        ]
        return create_local_dataframe(spark, rows, STATISTICS_SCHEMA)

    def is_constant(self, feature: str) -> bool:
        low, high = self.bounds.get(feature, (0.0, 0.0))
        return high - low < CONSTANT_RANGE_TOLERANCE

    def apply(self, pair_months: DataFrame) -> DataFrame:
        """Convert emotion counts to rates, then apply ``(x - min) / (max - min)`` without clipping. Constant features become 0."""
        return pair_months.selectExpr(
            *(f"{self._scaled(name)} AS {name}" for name in pair_months.columns)
        )

    def _scaled(self, column: str) -> str:
        if column not in MONTHLY_FEATURES:
            return column
        return self.formula(column) if column in SCALED_FEATURES else unscaled(column)

    def formula(self, column: str) -> str:
        """Return the SQL expression that scales one feature."""
        if self.is_constant(column):
            return "0D"
        low, high = self.bounds[column]
        return f"({unscaled(column)} - {double_literal(low)}) / {double_literal(high - low)}"


def compute_monthly_min_max(pair_months: DataFrame) -> DataFrame:
    """Compute each scaled feature's ``low`` and ``high`` per month, with the month's ``pairs`` and ``payments`` counts.

    With 38 rows per calendar month, the result is always small enough to collect.
    """
    unpivot_sql = f"posexplode(array({', '.join(map(unscaled, SCALED_FEATURES))})) AS (feature_no, value)"
    aggs = {
        "low": "min(value)",
        "high": "max(value)",
        "pairs": "count(*)",
        "payments": "sum(num_trans_sum)",
    }
    return aggregate(
        pair_months.selectExpr("*", unpivot_sql), ["year_month", "feature_no"], aggs
    )


def fit_and_scale(pair_months: DataFrame) -> DataFrame:
    """Fit a min-max scaler and apply it. The input is read twice, so it should be materialized or checkpointed."""
    return Scale.fit(pair_months).apply(pair_months)


def min_max_scale_columns(pair_months: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale additional ``columns`` that no stored scaler covers, using their own min and max."""
    bounds = pair_months.selectExpr(
        *(f"array(min({name}), max({name})) AS {name}" for name in columns)
    ).first()
    scaler = Scale(bounds.asDict(), fitted_rows=0)
    return pair_months.withColumns(
        {name: expr(scaler.formula(name)) for name in columns}
    )
