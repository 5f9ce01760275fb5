"""Tests for softmax regression with weights stored in a DataFrame."""

import random

import numpy as np
import pytest

from memowatch.errors import ModelError
from memowatch.models.softmax import fit_softmax_regression
from memowatch.plans import learning
from memowatch.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS_KEY,
    create_local_dataframe,
)
from tests.support import DATA_DIR, assert_tables_equal

CLASSES = ["a", "b", "c"]
TOKENS = ["always", *(f"t{n}" for n in range(12))]
EXAMPLES_SCHEMA = "tokens array<string>, label string"


def make_noisy_examples() -> list[tuple]:
    rng = random.Random(1)
    documents = [
        ["always", *rng.sample(TOKENS[1:], rng.randrange(4))] for _ in range(300)
    ]
    return [
        (doc, rng.choice([*CLASSES, *[CLASSES[TOKENS.index(doc[-1]) % 3]] * 5]))
        for doc in documents
    ]


def test_fit_converges_to_same_minimum_as_dense_gradient_descent(spark):
    rows = make_noisy_examples()
    features = np.array([[token in doc for token in TOKENS] for doc, _ in rows], float)
    labels = np.array([[label == name for name in CLASSES] for _, label in rows])

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        return np.exp(features @ weights) / np.exp(features @ weights).sum(
            axis=1, keepdims=True
        )

    def objective(weights: np.ndarray) -> float:
        return -np.log(predict_proba(weights)[labels]).sum() + (weights**2).sum() / 2

    ref_weights = np.zeros((len(TOKENS), len(CLASSES)))
    for _ in range(5000):
        ref_weights -= 0.003 * (
            features.T @ (predict_proba(ref_weights) - labels) + ref_weights
        )
    fitted_weights = {
        token: weights
        for token, *weights in fit_softmax_regression(
            create_local_dataframe(spark, rows, EXAMPLES_SCHEMA), CLASSES
        ).collect()
    }
    assert (
        objective(ref_weights)
        <= objective(np.array([fitted_weights[token] for token in TOKENS]))
        < 1.002 * objective(ref_weights)
    )


def test_sparse_fit_with_label_noise_matches_proximal_descent_and_drops_uninformative_tokens(
    spark,
):
    rng = random.Random(2)
    rare_tokens = [f"rare{n}" for n in range(300)]
    true_labels = [CLASSES[n % 3] for n in range(300)]
    noisy_labels = [
        rng.choice(CLASSES) if n % 10 == 0 else label
        for n, label in enumerate(true_labels)
    ]
    rows = [
        (["always", class_token, rare_token], label)
        for class_token, rare_token, label in zip(
            true_labels, rare_tokens, noisy_labels, strict=True
        )
    ]
    tokens = ["always", *CLASSES, *rare_tokens]
    features = np.array([[token in doc for token in tokens] for doc, _ in rows], float)
    labels = np.array(noisy_labels)[:, None] == CLASSES

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        return np.exp(features @ weights) / np.exp(features @ weights).sum(
            axis=1, keepdims=True
        )

    def objective(weights: np.ndarray) -> float:
        return (
            -np.log(0.9 * predict_proba(weights)[labels] + 0.1 / 3).sum()
            + (0.05 * weights**2 + 0.5 * abs(weights)).sum()
        )

    ref_weights = np.zeros((len(tokens), len(CLASSES)))
    for _ in range(3000):
        clean_label_prob = 0.9 * predict_proba(ref_weights)[labels][:, None]
        ref_weights -= 0.01 * (
            features.T
            @ (
                clean_label_prob
                / (clean_label_prob + 0.1 / 3)
                * (predict_proba(ref_weights) - labels)
            )
            + 0.1 * ref_weights
        )
        ref_weights = np.sign(ref_weights) * np.maximum(
            abs(ref_weights) - 0.01 * 0.5, 0
        )
    examples_df = create_local_dataframe(
        spark, [*rows, (["always", "a"], None), (["unrated"], "other")], EXAMPLES_SCHEMA
    )
    weights_df = fit_softmax_regression(
        examples_df, CLASSES, penalty=0.1, sparsity=0.5, slips=0.1
    )
    fitted_weights = {token: weights for token, *weights in weights_df.collect()}
    assert set(CLASSES) <= set(fitted_weights) <= {"always", *CLASSES}
    assert objective(
        np.array([fitted_weights.get(token, [0, 0, 0]) for token in tokens])
    ) < 1.02 * objective(ref_weights)


@pytest.mark.parametrize("settings", [{"penalty": 0}, {"sparsity": -1}, {"slips": 1}])
def test_rejects_invalid_hyperparameters(spark, settings):
    with pytest.raises(ModelError):
        fit_softmax_regression(
            create_local_dataframe(spark, [], EXAMPLES_SCHEMA), CLASSES, **settings
        )


def test_vocabulary_too_large_to_broadcast_gives_same_weights(spark, configure):
    examples_df = create_local_dataframe(spark, make_noisy_examples(), EXAMPLES_SCHEMA)
    broadcast_weights = fit_softmax_regression(examples_df, CLASSES, passes=2).toArrow()
    configure(
        {
            MAX_BROADCAST_ROWS: 3,
            MAX_GROUP_ROWS_KEY: 50,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_tables_equal(
        fit_softmax_regression(examples_df, CLASSES, passes=2), broadcast_weights
    )


def test_emotion_model_holdout_accuracy_on_large_sample(spark, record_property):
    predictions_df = learning.train_emotion_model(
        spark, str(DATA_DIR / "sf0.1")
    ).dropna()
    accuracy = predictions_df.selectExpr(
        "avg(int(rated_emotion = predicted_emotion))"
    ).first()[0]
    record_property("accuracy", accuracy)
    assert accuracy > 0.87
