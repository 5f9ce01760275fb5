"""Classifiers that predict the probability of abuse from a feature table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from memowatch.columns import BIAS_TERM
from memowatch.errors import ModelError
from memowatch.functions.fragments import balanced_sum, double_literal, sigmoid
from memowatch.models.linear_algebra import to_matrix, build_input_array
from memowatch.operators.skew import collect_if_small
from memowatch.session import MAX_BROADCAST_BYTES, create_local_dataframe

MAX_MODEL_ROWS = 1_000_000


class Classifier(Protocol):
    @property
    def inputs(self) -> Sequence[str]:
        """The feature columns that the model reads."""

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``probability_abuse`` column. All input columns must be present and non-null."""


def collect_model_rows(table: DataFrame) -> list[dict]:
    """Collect a model table to the driver, raising ModelError if it is too large."""
    rows = collect_if_small(table, MAX_MODEL_ROWS)
    if rows is None:
        raise ModelError(
            f"a model may have at most {MAX_MODEL_ROWS} weights or leaves, within {MAX_BROADCAST_BYTES}"
        )
    return rows.to_pylist()


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model whose feature weights and bias give the log-odds of abuse."""

    weights: Mapping[str, float]
    bias: float = 0.0

    @classmethod
    def from_table(cls, table: DataFrame, name: str | None = None) -> "LogisticModel":
        """Load from ``model_name``, ``feature`` and ``weight`` rows. ``name`` is optional if there is only one model."""
        rows = collect_model_rows(
            table if name is None else table.where(col("model_name") == name)
        )
        model_names = sorted({row["model_name"] for row in rows})
        if len(model_names) != 1:
            raise ModelError(
                f"name one of the models {model_names}"
                if model_names
                else f"there is no model {name!r}"
            )
        weights = {row["feature"]: row["weight"] for row in rows}
        bias = weights.pop(BIAS_TERM, 0.0)
        return cls(dict(sorted(weights.items())), bias)

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        rows = [
            (name, feature, weight)
            for feature, weight in {BIAS_TERM: self.bias, **self.weights}.items()
        ]
        return create_local_dataframe(
            spark, rows, "model_name string, feature string, weight double"
        )

    @property
    def inputs(self) -> list[str]:
        return list(self.weights)

    @property
    def logit(self) -> str:
        """The SQL expression for the log-odds of abuse."""
        products = [
            f"{double_literal(weight)} * `{name}`"
            for name, weight in self.weights.items()
        ]
        return balanced_sum([double_literal(self.bias), *products])

    def predict(self, features: DataFrame) -> DataFrame:
        return features.selectExpr("*", f"{sigmoid(self.logit)} AS probability_abuse")


class Leaf(NamedTuple):
    tests: tuple[tuple[str, float, bool], ...]
    """Root-to-leaf conditions as (feature, threshold, below): value < threshold if below, else value >= threshold."""
    value: float
    tree_no: int


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble that scores a row by summing the values of all leaves whose split conditions it satisfies.

    Conditions are evaluated in NumPy because thousands of them would exceed Spark's codegen method size limit.
    """

    inputs: Sequence[str]
    leaves: Sequence[Leaf]
    log_odds: bool = True
    """True if the leaf sum is the log-odds of abuse (boosting), false if it is the probability (random forest)."""

    @classmethod
    def from_table(cls, table: DataFrame) -> "TreeEnsemble":
        """Load from ``conditions``, ``leaf_value`` and optional ``tree_no``. Drop leaves with an incomplete condition."""
        inputs, leaves = set(), []
        for row in collect_model_rows(
            table.select("conditions", "leaf_value", *{"tree_no"} & set(table.columns))
        ):
            conditions = [condition or {} for condition in row["conditions"]]
            splits = tuple(
                (
                    condition.get("feature"),
                    condition.get("threshold"),
                    condition.get("below"),
                )
                for condition in conditions
            )
            inputs.update(feature for feature, _, _ in splits if feature is not None)
            if all(None not in split for split in splits):
                leaves.append(Leaf(splits, row["leaf_value"], row.get("tree_no", 0)))
        return cls(sorted(inputs), sorted(leaves))

    def applying(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boolean mask per leaf of the rows that reach it. ``matrix`` has one column per feature in ``inputs``."""
        columns = dict(zip(self.inputs, matrix.T.copy(), strict=True))
        for leaf in self.leaves:
            mask = np.ones(len(matrix), dtype=bool)
            for feature, threshold, below in leaf.tests:
                mask &= (
                    columns[feature] < threshold
                    if below
                    else columns[feature] >= threshold
                )
            yield mask

    def probability(self, leaf_sum: str) -> str:
        """Return the SQL expression that converts the sum of leaf values to a probability of abuse."""
        return sigmoid(leaf_sum) if self.log_odds else leaf_sum

    def predict(self, features: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def sum_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                leaf_masks = zip(
                    self.leaves,
                    self.applying(to_matrix(batch, len(self.inputs))),
                    strict=True,
                )
                yield pa.array(
                    sum(
                        (mask * leaf.value for leaf, mask in leaf_masks),
                        np.zeros(len(batch)),
                    )
                )

        scored = features.withColumn(
            "leaf_total", sum_leaf_values(build_input_array(self.inputs))
        )
        return scored.withColumn(
            "probability_abuse", expr(self.probability("leaf_total"))
        ).drop("leaf_total")
