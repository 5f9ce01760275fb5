"""Manual review verdicts for pair-months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from memowatch.columns import PAIR_MONTH_KEYS
from memowatch.operators.skew import is_broadcastable, join_repartitioned
from memowatch.session import max_task_rows


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each pair-month's latest verdict, ignoring undecided reviews. ``label`` 1 confirms abuse, 0 clears it."""
    decided_df = reviews.where("label IN (0, 1)")
    latest_df = decided_df.groupBy(*PAIR_MONTH_KEYS).agg(
        expr("max(struct(reviewed_at, review_id, label)) AS latest")
    )
    return latest_df.select(*PAIR_MONTH_KEYS, "latest.label", "latest.reviewed_at")


def with_label(
    pair_months: DataFrame, verdicts: DataFrame, how: str = "inner", row_count: int = 0
) -> DataFrame:
    """Add each pair-month's verdict as ``label``. A left join keeps unlabeled pair-months.

    If the verdicts are too large to broadcast, the join sorts every pair-month, labeled or not. Pass ``row_count``
    for wide rows, such as features, so that the partition count scales with the data.
    """
    labels = verdicts.select(*PAIR_MONTH_KEYS, "label")
    if row_count > max_task_rows(labels.sparkSession) and is_broadcastable(labels):
        return pair_months.join(broadcast(labels), PAIR_MONTH_KEYS, how)
    return join_repartitioned(pair_months, labels, PAIR_MONTH_KEYS, how, row_count)
