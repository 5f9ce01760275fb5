"""Tests for feature attribution of tree scores. The default ensemble is also checked against its reference SQL."""

import math

import pytest
from pyspark.sql.functions import expr

from memowatch import Scale, score
from memowatch.columns import PAIR_KEYS
from memowatch.errors import MissingColumnsError, ModelError
from memowatch.models.classifiers import LogisticModel, TreeEnsemble
from memowatch.models.forests import to_tree_ensemble
from memowatch.models.training import train_classifier
from memowatch.operators.attribution import compute_tree_contributions
from memowatch.plans import casework
from memowatch.session import create_local_dataframe
from memowatch.sources.tables import SCHEMAS
from tests.support import assert_tables_equal

FEATURES_SCHEMA = "sender_id int, receiver_id int, x double, y double"
LEAVES = [
    (0, [("x", 0.5, True)], -1.0),
    (0, [("x", 0.5, False), ("y", 0.5, True)], 1.0),
    (0, [("x", 0.5, False), ("y", 0.5, False), ("x", 0.9, True)], 5.0),
    (0, [("x", 0.5, False), ("y", 0.5, False), ("x", 0.9, False)], 100.0),
    (1, [], 0.25),
    (2, [("y", None, True)], 7.0),
    (2, [None], 7.0),
]


def make_ensemble(spark, leaves: list[tuple]) -> TreeEnsemble:
    return TreeEnsemble.from_table(
        create_local_dataframe(
            spark, [(0, *leaf) for leaf in leaves], SCHEMAS["model_leaves"]
        )
    )


def test_contributions_match_hand_computed_values(spark):
    rows = [
        (1, 0, None, 0.9),
        (2, 0, math.nan, 0.0),
        (3, 0, 0.5, 0.0),
        (4, 0, 0.6, 0.5),
    ]
    result = compute_tree_contributions(
        create_local_dataframe(spark, rows, FEATURES_SCHEMA),
        make_ensemble(spark, LEAVES[::-1]),
    ).collect()
    # In the first tree, the mean leaf value is 1 for all four rows and 3 for the two with x >= 0.5.
    assert sorted(
        (row.sender_id, row.feature, row.feature_value, row.contribution, row.base)
        for row in result
    ) == [
        (1, "x", 0.0, -2.0, 1.25),
        (2, "x", 0.0, -2.0, 1.25),
        (3, "x", 0.5, 2.0, 1.25),
        (3, "y", 0.0, -2.0, 1.25),
        (4, "x", 0.6, 2.0, 1.25),
        (4, "y", 0.5, 2.0, 1.25),
    ]
    assert max(row.probability_abuse for row in result) == pytest.approx(
        1 / (1 + math.exp(-5.25))
    )


def test_no_rows_or_splits_returns_empty_and_invalid_inputs_raise(spark):
    features = create_local_dataframe(spark, [(1, 0, 0.1, 0.2)], FEATURES_SCHEMA)
    assert compute_tree_contributions(
        features.limit(0), make_ensemble(spark, LEAVES)
    ).isEmpty()
    assert compute_tree_contributions(
        features, make_ensemble(spark, [(1, [], 0.25)])
    ).isEmpty()
    with pytest.raises(MissingColumnsError, match="y"):
        compute_tree_contributions(features.drop("y"), make_ensemble(spark, LEAVES))
    with pytest.raises(ModelError):
        to_tree_ensemble(spark, LogisticModel({"x": 1.0}))


def test_forest_contributions_sum_to_predicted_probabilities(spark):
    columns = [
        "id AS sender_id",
        "0 AS receiver_id",
        "id % 7 / 8 AS x",
        "id % 11 / 16 AS y",
    ]
    training_df = spark.range(300).selectExpr(
        *columns, "int(id % 7 > 3 OR id % 13 = 0) AS label"
    )
    forest = train_classifier(training_df, ["x", "y"], Scale({}, 0))
    # Shifting x by half a step puts the shifted values exactly on split thresholds.
    features = training_df.withColumn("x", expr("x + sender_id % 2 / 16"))
    contributions = compute_tree_contributions(
        features, to_tree_ensemble(spark, forest)
    )
    totals = contributions.groupBy(*PAIR_KEYS).agg(
        expr("min(base) + sum(contribution) AS probability_abuse")
    )
    assert_tables_equal(totals, score(features, forest).drop("probability_non_abuse"))
    importance = dict(
        contributions.groupBy("feature").agg(expr("avg(abs(contribution))")).collect()
    )
    assert importance["x"] > 5 * importance["y"]


def test_tree_score_explanations_return_top_contributions(spark, folder, expected):
    reference_sql = """
        SELECT sender_id, receiver_id, row_number() OVER (
                PARTITION BY sender_id, receiver_id ORDER BY round(contribution, 9) DESC, feature)::INT AS reason_no,
            feature, feature_value, contribution, probability_abuse
        FROM tree_score_contributions WHERE contribution > 1e-9 QUALIFY reason_no <= 3"""
    explanations = casework.score_explanations(
        spark, folder, classifier=f"{folder}/model_leaves.parquet"
    )
    assert_tables_equal(
        explanations, expected.query(reference_sql, "tree_score_contributions")
    )
