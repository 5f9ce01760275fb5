"""Tests for model-agnostic Shapley feature attribution. The default model is also checked against its reference SQL."""

import math
from itertools import combinations, permutations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr

from memowatch import Scale, Tables, score
from memowatch.columns import PAIR_KEYS
from memowatch.errors import MissingColumnsError, ModelError
from memowatch.models.classifiers import Leaf, LogisticModel, TreeEnsemble
from memowatch.models.onnx_export import serialize_logistic_classifier
from memowatch.models.training import train_classifier
from memowatch.operators.shapley import (
    compute_shapley_contributions,
    sample_permutations,
)
from memowatch.plans import casework
from memowatch.session import create_local_dataframe
from tests.support import assert_tables_equal, get_physical_plan

FEATURE_NAMES = ["w", "x", "y", "z"]
FEATURES_SCHEMA = (
    "sender_id int, receiver_id int, w double, x double, y double, z double"
)
ROWS = [
    (1, 0, 0.9, 0.8, 0.7, 0.1),
    (2, 0, None, 0.9, math.nan, 0.5),
    (3, 0, 0.6, 0.0, 0.9, 0.3),
    (None, 0, 0, 0, 0, 0),
]
LEAVES = [
    Leaf((("w", 0.5, False), ("x", 0.5, False), ("y", 0.5, False)), 3.0, 0),
    Leaf((("w", 0.5, False), ("x", 0.2, True)), -2.0, 0),
    Leaf((("y", 0.1, True),), -1.0, 1),
]


def probability(values: dict[str, float]) -> float:
    active_leaves = [
        leaf
        for leaf in LEAVES
        if all(
            (values[name] < threshold) == below for name, threshold, below in leaf.tests
        )
    ]
    return 1 / (1 + math.exp(-sum(leaf.value for leaf in active_leaves)))


def test_all_permutations_give_exact_shapley_values(spark):
    imputed = {
        row[0]: [
            0.0 if value is None or math.isnan(value) else value for value in row[2:]
        ]
        for row in ROWS
    }
    instances = {
        sender: dict(zip(FEATURE_NAMES, values, strict=True))
        for sender, values in imputed.items()
    }
    means = {
        name: sum(instance[name] for instance in instances.values()) / len(instances)
        for name in FEATURE_NAMES
    }

    def shapley_value(instance: dict[str, float], name: str) -> float:
        def coalition_value(*names: str) -> float:
            return probability(means | {name: instance[name] for name in names})

        subsets = [
            subset
            for size in range(4)
            for subset in combinations(set(FEATURE_NAMES) - {name}, size)
        ]
        return sum(
            (coalition_value(*subset, name) - coalition_value(*subset))
            / math.comb(3, len(subset))
            / 4
            for subset in subsets
        )

    model = TreeEnsemble(FEATURE_NAMES, LEAVES)
    all_permutations = list(permutations(range(4)))
    result = compute_shapley_contributions(
        create_local_dataframe(spark, ROWS, FEATURES_SCHEMA), model, all_permutations
    ).collect()
    assert len({(row.sender_id, row.feature) for row in result}) == len(result) == 16
    for row in result:
        instance = instances[row.sender_id]
        expected_values = (
            instance[row.feature],
            shapley_value(instance, row.feature),
            probability(means),
            probability(instance),
        )
        assert row[3:] == pytest.approx(expected_values, abs=1e-12)


def test_single_draw_contributions_sum_to_gbt_probabilities(spark):
    columns = [
        "id AS sender_id",
        "0 AS receiver_id",
        "id % 7 / 8 AS x",
        "id % 11 / 16 AS y",
        "1D AS z",
    ]
    examples_df = spark.range(200).selectExpr(
        *columns, "int(id % 7 > 3 OR id % 13 = 0) AS label"
    )
    gbt_model = train_classifier(
        examples_df, ["x", "y", "z"], Scale({}, 0), GBTClassifier(maxIter=2, maxDepth=2)
    )
    contributions_df = compute_shapley_contributions(
        examples_df, gbt_model, sample_permutations(gbt_model.inputs, draws=1)
    )
    totals_df = contributions_df.groupBy(*PAIR_KEYS).agg(
        expr("min(base) + sum(contribution) AS probability_abuse")
    )
    assert_tables_equal(
        totals_df, score(examples_df, gbt_model).drop("probability_non_abuse")
    )
    importances = dict(
        contributions_df.groupBy("feature")
        .agg(expr("avg(abs(contribution))"))
        .collect()
    )
    assert importances["x"] > 5 * importances["y"] and importances["z"] < 1e-12


def test_onnx_model_explanations_are_top_shapley_contributions(
    spark, folder, expected, tmp_path
):
    model = Tables(spark, folder).classifier("long")
    onnx_path = tmp_path / "long.onnx"
    onnx_path.write_bytes(serialize_logistic_classifier(model.weights, model.bias))
    expected_sql = """
        SELECT sender_id, receiver_id, row_number() OVER (
                PARTITION BY sender_id, receiver_id ORDER BY round(contribution, 9) DESC, feature)::INT AS reason_no,
            feature, feature_value, contribution, probability_abuse
        FROM shapley_contributions WHERE contribution > 1e-9 QUALIFY reason_no <= 3"""
    explanations_df = casework.score_explanations(
        spark, folder, classifier=str(onnx_path)
    )
    assert_tables_equal(
        explanations_df.where("probability_abuse >= 0.5"),
        expected.query(expected_sql, "shapley_contributions"),
    )


def test_shuffles_only_explained_rows_and_computes_baseline_over_all_rows(spark):
    features_df = create_local_dataframe(spark, ROWS, FEATURES_SCHEMA)
    model = LogisticModel({"w": 4.0, "z": 1.0}, -3.0)
    flagged_df, unfiltered_df = (
        compute_shapley_contributions(features_df, model, [(1, 0)], min_score)
        for min_score in (0.5, 0)
    )
    assert get_physical_plan(flagged_df).count("Exchange") == 1
    assert_tables_equal(flagged_df, unfiltered_df.where("sender_id = 1"))


def test_empty_input_gives_no_contributions_and_invalid_input_raises(spark):
    features_df = create_local_dataframe(spark, ROWS, FEATURES_SCHEMA)
    model = LogisticModel({"w": 4.0, "z": 1.0})
    assert compute_shapley_contributions(
        features_df.limit(0), model, [(0, 1)]
    ).isEmpty()
    assert compute_shapley_contributions(
        features_df, LogisticModel({}), sample_permutations([])
    ).isEmpty()
    with pytest.raises(MissingColumnsError, match="z"):
        compute_shapley_contributions(features_df.drop("z"), model, [(0, 1)])
    for invalid_permutations in ([], [(0, 0)], [(0,)]):
        with pytest.raises(ModelError):
            compute_shapley_contributions(features_df, model, invalid_permutations)
