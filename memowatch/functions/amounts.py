"""Parsing of monetary amounts as formatted by users and payment gateways."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# A plain cast would also accept '5d', 'NaN' and 'Infinity'.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
LOW_VALUE_LIMIT = 1.0


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) <= sys.float_info.max, value)


def parse_amount(raw_amount: Column) -> Column:
    """Parse a string such as ``' 1,234.50'`` as a double, returning null if it is invalid or not finite."""
    cleaned = replace(raw_amount, lit(","))
    return when(
        cleaned.rlike(DECIMAL_PATTERN), finite_or_null(cleaned.try_cast("double"))
    )


def is_low_value(amount: Column) -> Column:
    """Check whether an amount is positive but so small that the payment was probably made just to send a message."""
    return (amount > 0) & (amount <= LOW_VALUE_LIMIT)
