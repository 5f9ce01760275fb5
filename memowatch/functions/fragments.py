"""SQL expression builders. Wide projections are much faster to build from SQL strings than from Columns."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, a mapping of output column name to SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def string_array(names: Sequence[str]) -> str:
    """Build a SQL array literal of column or class names."""
    return f"CAST(array({', '.join(map(repr, names))}) AS array<string>)"


def double_array(exprs: Iterable[str]) -> str:
    """Build a SQL array of numeric expressions, typed as ``array<double>`` even when empty."""
    return f"CAST(array({', '.join(exprs)}) AS array<double>)"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum ``terms`` as a balanced expression tree, since Spark's analyzer needs one pass per nesting level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def sigmoid(logit: str) -> str:
    """Convert the log-odds ``logit`` to a probability."""
    return f"1D / (1D + exp(-({logit})))"


def argmax_label(values: str, labels: Sequence[str]) -> str:
    """Return the label at the index of the array's maximum value. Ties resolve to the first index."""
    return f"element_at({string_array(labels)}, int(array_position({values}, array_max({values}))))"


def truncate_score(score: str) -> str:
    """Round a score to nine decimal places so that floating-point noise does not affect sort order."""
    return f"round({score}, 9)"


def unit_bin(value: str, num_bins: int) -> str:
    """Return a value's index among ``num_bins`` equal-width bins over [0, 1]. The last bin includes 1."""
    return f"int(least(floor({num_bins} * {value}), {num_bins - 1}))"


def interpolate(lower: str, upper: str, rank: str) -> str:
    """Linearly interpolate at a fractional ``rank`` between the values at the adjacent integer ranks."""
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def quantile_of_sorted(values: str, quantile: float) -> str:
    """Compute the exact, linearly interpolated quantile of a sorted, non-empty array."""
    rank = f"({double_literal(quantile)} * (size({values}) - 1))"
    return interpolate(
        f"get({values}, int(floor({rank})))", f"get({values}, int(ceil({rank})))", rank
    )
