"""Attribute a tree ensemble's score to the features on each row's decision paths (Saabas, 2014).

A node's expected value is the mean leaf value over all rows that pass through it, and a leaf's is its own value.
Each split attributes the change in expected value to its feature. The base value (the sum of the expected values
at the roots) plus all contributions therefore equals the sum of the row's leaf values exactly.

The first pass counts the rows that reach each leaf, which determines each leaf's contributions. The second pass
sums those contributions per row. Only the counts are shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from memowatch.columns import PAIR_KEYS
from memowatch.functions.fragments import truncate_score, string_array
from memowatch.models.classifiers import TreeEnsemble
from memowatch.models.linear_algebra import (
    to_matrix,
    build_input_array,
    sum_batch_statistic,
)
from memowatch.operators.scoring import NEGLIGIBLE_CONTRIBUTION, select_model_inputs
from memowatch.session import checkpoint

ATTRIBUTION_SCHEMA = "base double, total double, shares array<struct<input_no: int, feature_value: double, contribution: double>>"


def compute_tree_contributions(
    features: DataFrame,
    ensemble: TreeEnsemble,
    keep_cols: Sequence[str] = tuple(PAIR_KEYS),
) -> DataFrame:
    """Return one row per input row and ``feature`` on its decision paths.

    The output has ``keep_cols``, the ``feature_value`` and ``contribution``, and the input row's ``base`` and
    ``probability_abuse``. Expected values are computed over ``features``. Null and NaN are treated as 0.
    """
    contributions = _compute_attributions(features, ensemble, keep_cols).selectExpr(
        "*", "inline(shares)"
    )
    return contributions.selectExpr(
        *keep_cols,
        _feature_name_sql(ensemble),
        "feature_value",
        "contribution",
        "base",
        "probability_abuse",
    )


def explain_tree_scores(
    features: DataFrame, ensemble: TreeEnsemble, max_reasons: int = 3
) -> DataFrame:
    """Return the features with the largest positive contributions for each pair, breaking ties by feature name."""
    positive_sql = (
        f"filter(shares, share -> share.contribution > {NEGLIGIBLE_CONTRIBUTION})"
    )
    name_sql = f"{string_array(ensemble.inputs)}[share.input_no]"
    sortable_sql = f"transform({positive_sql}, share -> (-{truncate_score('share.contribution')} AS rank, {name_sql}, share AS share))"
    return (
        _compute_attributions(features, ensemble, PAIR_KEYS)
        .selectExpr(
            "*",
            f"posexplode(slice(sort_array({sortable_sql}).share, 1, {max_reasons})) AS (place, share)",
        )
        .selectExpr(
            *PAIR_KEYS, "place + 1 AS reason_no", "share.*", "probability_abuse"
        )
        .selectExpr(
            *PAIR_KEYS,
            "reason_no",
            _feature_name_sql(ensemble),
            "feature_value",
            "contribution",
            "probability_abuse",
        )
    )


def _feature_name_sql(ensemble: TreeEnsemble) -> str:
    return f"{string_array(ensemble.inputs)}[input_no] AS feature"


def _compute_attributions(
    features: DataFrame, ensemble: TreeEnsemble, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the ``base`` value, feature contributions (``shares``) and probability for each row of ``features``."""
    inputs_df = checkpoint(select_model_inputs(features, ensemble, keep_cols))

    def count_rows_per_leaf(matrix: np.ndarray) -> np.ndarray:
        return np.array(
            [leaf_mask.sum() for leaf_mask in ensemble.applying(matrix[:, 1:])], float
        )

    leaf_contributions = _compute_leaf_contributions(
        ensemble, sum_batch_statistic(inputs_df, ensemble.inputs, count_rows_per_leaf)
    )

    @arrow_udf(ATTRIBUTION_SCHEMA)
    def attribute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_batch_attributions(
                to_matrix(batch, len(ensemble.inputs)), ensemble, leaf_contributions
            )
            for batch in batches
        )

    attributions = inputs_df.select(
        *keep_cols, attribute(build_input_array(ensemble.inputs)).alias("result")
    )
    probability_sql = f"{ensemble.probability('result.total')} AS probability_abuse"
    return attributions.selectExpr(
        *keep_cols, "result.base", "result.shares", probability_sql
    )


def _compute_leaf_contributions(
    ensemble: TreeEnsemble, leaf_counts: np.ndarray
) -> list[tuple[float, dict[int, float]]]:
    """Return, for each leaf, the expected value at its root and its path's contributions by feature index."""
    node_counts, node_sums = Counter(), Counter()
    for leaf, count in zip(ensemble.leaves, leaf_counts.tolist(), strict=True):
        for depth in range(len(leaf.tests) + 1):
            node_counts[leaf.tree_no, leaf.tests[:depth]] += count
            node_sums[leaf.tree_no, leaf.tests[:depth]] += count and count * leaf.value
    feature_indices = {name: index for index, name in enumerate(ensemble.inputs)}
    result = []
    for leaf in ensemble.leaves:
        nodes = [(leaf.tree_no, leaf.tests[:depth]) for depth in range(len(leaf.tests))]
        expected_values = [
            *(node_sums[node] / max(node_counts[node], 1) for node in nodes),
            leaf.value,
        ]
        contributions = defaultdict(float)
        for (feature, _, _), (parent_value, child_value) in zip(
            leaf.tests, pairwise(expected_values), strict=True
        ):
            contributions[feature_indices[feature]] += child_value - parent_value
        result.append((expected_values[0], dict(contributions)))
    return result


def _compute_batch_attributions(
    matrix: np.ndarray, ensemble: TreeEnsemble, leaf_contributions: list
) -> pa.StructArray:
    base, total = np.zeros((2, len(matrix)))
    contributions = np.zeros(matrix.shape)
    is_on_path = np.zeros(matrix.shape, bool)
    for leaf, leaf_mask, (root_value, path_contributions) in zip(
        ensemble.leaves, ensemble.applying(matrix), leaf_contributions, strict=True
    ):
        row_indices = np.flatnonzero(leaf_mask)
        base[row_indices] += root_value
        total[row_indices] += leaf.value
        for feature_index, contribution in path_contributions.items():
            contributions[row_indices, feature_index] += contribution
            is_on_path[row_indices, feature_index] = True
    field_arrays = [
        np.nonzero(is_on_path)[1].astype(np.int32),
        matrix[is_on_path],
        contributions[is_on_path],
    ]
    contribution_structs = pa.StructArray.from_arrays(
        field_arrays, ["input_no", "feature_value", "contribution"]
    )
    row_contributions = pa.ListArray.from_arrays(
        np.append(0, is_on_path.sum(axis=1).cumsum()), contribution_structs
    )
    return pa.StructArray.from_arrays(
        [base, total, row_contributions], ["base", "total", "shares"]
    )
