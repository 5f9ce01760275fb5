"""Identify the initiator when two accounts exchange toxic messages, so a victim's reply is not mistaken for abuse."""

from pyspark.sql import DataFrame

from memowatch.columns import ACCOUNT_PAIR_KEYS, PAIR_KEYS
from memowatch.functions.fragments import aggregate
from memowatch.operators.prepare import exclude_self_payments, with_undirected_key
from memowatch.operators.signals import ALERT_THRESHOLD

IS_TOXIC_MONTH = f"toxicity_percentile >= {ALERT_THRESHOLD}"
DIRECTIONAL_AGGREGATES = {
    "toxic_months": "count_if({own} AND " + IS_TOXIC_MONTH + ")",
    "first_toxic_month": "min(IF({own} AND " + IS_TOXIC_MONTH + ", year_month, NULL))",
    "payments": "bigint(sum(IF({own}, num_trans_sum, 0)))",
    "fearful_payments": "bigint(sum(IF({own}, fear_sum, 0)))",
}
ROLE_SQL = """CASE WHEN toxic_months_back = 0 THEN 'one-sided'
               WHEN first_toxic_month < first_toxic_month_back THEN 'began'
               WHEN first_toxic_month > first_toxic_month_back THEN 'answered' ELSE 'mutual' END AS role"""


def classify_aggressor_roles(pair_months: DataFrame) -> DataFrame:
    """Return the ``role`` and totals of each pair with a toxic month, plus the reverse pair's totals (``*_back``).

    ``pair_months`` must be unscaled. This is a single aggregation on the undirected account pair, so it needs
    no shuffle if the table is bucketed by that key.
    """
    directions = {"up": "sender_id = account_low", "down": "sender_id = account_high"}
    agg_exprs = {
        f"{name}_{direction}": sql.format(own=predicate)
        for direction, predicate in directions.items()
        for name, sql in DIRECTIONAL_AGGREGATES.items()
    }
    pair_totals = aggregate(
        with_undirected_key(exclude_self_payments(pair_months)),
        ACCOUNT_PAIR_KEYS,
        agg_exprs,
    )
    up_cols, down_cols = (
        [f"{name}_{direction}" for name in DIRECTIONAL_AGGREGATES]
        for direction in directions
    )
    stack_args = ", ".join(
        [
            *ACCOUNT_PAIR_KEYS,
            *up_cols,
            *down_cols,
            *reversed(ACCOUNT_PAIR_KEYS),
            *down_cols,
            *up_cols,
        ]
    )
    aliases = ", ".join(
        [
            *PAIR_KEYS,
            *DIRECTIONAL_AGGREGATES,
            *(f"{name}_back" for name in DIRECTIONAL_AGGREGATES),
        ]
    )
    return (
        pair_totals.selectExpr(f"stack(2, {stack_args}) AS ({aliases})")
        .where("toxic_months > 0")
        .selectExpr("*", ROLE_SQL)
    )
