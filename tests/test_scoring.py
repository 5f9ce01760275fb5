"""Tests for classifiers, and for scoring jobs validated against another job's reference SQL on modified input."""

import math

import pytest

from memowatch import Output, Request, Tables, load_classifier, score, score_payments
from memowatch.errors import MissingColumnsError, ModelError
from memowatch.models.classifiers import LogisticModel, TreeEnsemble
from memowatch.operators.scoring import explain_scores
from memowatch.plans import scoring
from memowatch.session import create_local_dataframe
from memowatch.sources.tables import SCHEMAS
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def features(spark):
    rows = [(1, 2, 0.2, 1.0), (2, 1, 0.5, None), (3, 3, float("nan"), 0.0)]
    return create_local_dataframe(
        spark, rows, "sender_id long, receiver_id long, x double, y double"
    )


def get_logits(rows) -> list[tuple]:
    return [
        (
            row.sender_id,
            round(math.log(row.probability_abuse / row.probability_non_abuse), 9),
        )
        for row in rows
    ]


def test_scores_are_sorted_and_missing_values_count_as_zero(features):
    assert get_logits(
        score(features, LogisticModel({"x": 10, "y": 1}, -2)).collect()
    ) == [(2, 3), (1, 1), (3, -2)]


def test_leaves_apply_when_all_their_conditions_hold(spark, features):
    def make_leaf(value, *conditions):
        return (
            0,
            0,
            [
                cond and dict(zip(["feature", "threshold", "below"], cond, strict=True))
                for cond in conditions
            ],
            value,
        )

    leaves = [
        make_leaf(1.0),
        make_leaf(2.0, ("x", 0.5, False)),
        make_leaf(4.0, ("x", 0.5, True), ("y", 0.5, True)),
        make_leaf(8.0, ("x", None, True)),
        make_leaf(8.0, None),
    ]
    ensemble = TreeEnsemble.from_table(
        create_local_dataframe(spark, leaves, SCHEMAS["model_leaves"])
    )
    assert get_logits(score(features, ensemble).collect()) == [(3, 5), (2, 3), (1, 1)]

    incompatible_ensemble = TreeEnsemble.from_table(
        create_local_dataframe(
            spark, [make_leaf(1.0, ("z", 0.5, True))], SCHEMAS["model_leaves"]
        )
    )
    with pytest.raises(MissingColumnsError, match=": z"):
        score(features, incompatible_ensemble)


@pytest.mark.parametrize(
    ("model", "lag", "missing"),
    [("retired", 2, "pos_mean"), ("long", 0, "month_min1_date")],
)
def test_incompatible_model_fails_fast(spark, folder, models, model, lag, missing):
    tables = Tables(spark, folder)
    with pytest.raises(MissingColumnsError) as exc_info:
        score_payments(
            tables.payments, models, tables.classifier(model), Request(lag=lag)
        )
    assert missing in exc_info.value.missing


def test_intercept_only_model_has_constant_score_and_no_explanations(features):
    constant_model = LogisticModel({}, 0.5)
    assert get_logits(score(features, constant_model).collect()) == [
        (1, 0.5),
        (2, 0.5),
        (3, 0.5),
    ]
    assert_tables_equal(
        explain_scores(features, constant_model),
        explain_scores(features, LogisticModel({"x": 1})).limit(0),
    )


def test_ids_are_never_model_inputs(features):
    with pytest.raises(MissingColumnsError, match="sender_id"):
        score(features, LogisticModel({"sender_id": 1}))


def test_classifiers_are_loaded_by_path(spark, folder, features, tmp_path):
    model = LogisticModel({"x": 10.0}, -2.0)
    Output(spark, tmp_path).write(model.to_table(spark, "mine"))
    assert_tables_equal(score(features, str(tmp_path)), score(features, model))
    assert isinstance(
        load_classifier(spark, f"{folder}/model_leaves.parquet"), TreeEnsemble
    )
    assert (
        len(load_classifier(spark, f"{folder}/model_weights.parquet", "short").inputs)
        == 59
    )
    for table_name, model_name in [
        ("model_weights", None),
        ("model_weights", "absent"),
        ("payments", None),
    ]:
        with pytest.raises(ModelError):
            load_classifier(spark, f"{folder}/{table_name}.parquet", model_name)


def assert_ranked_by_position(ranked_df) -> None:
    rows = ranked_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.probability_abuse for row in rows] == sorted(
        (row.probability_abuse for row in rows), reverse=True
    )


def test_csv_round_trip_preserves_scores(spark, folder, expected, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    csv_path = str(tmp_path / "payments.csv")
    expected.db.sql("SELECT DISTINCT * FROM payments").write_csv(csv_path)
    ranked_df = scoring.score_csv_long(spark, folder, csv_path)
    assert len(ranked_df.inputFiles()) > 1
    assert_ranked_by_position(ranked_df)
    assert_tables_equal(ranked_df.drop("position"), expected["abuse_scores_long"])
