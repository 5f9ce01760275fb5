"""Tests that evaluate trained models on held-out data and compare fitted statistics with NumPy."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression

from memowatch import Output, Request, Scale, Tables, load_classifier, score_payments
from memowatch.columns import (
    LAGGED_FEATURES,
    EMOTIONS,
    PAIR_KEYS,
    TOXICITY_CLASSES,
    feature_names,
)
from memowatch.errors import ModelError
from memowatch.models.text_training import train_emotion_weights, train_toxicity_weights
from memowatch.models.token_weights import TokenWeightModel
from memowatch.models.training import fit_logistic, out_of_fold_scores, train_classifier
from memowatch.models.unsupervised import compute_anomaly_scores, cluster_pairs
from memowatch.operators.evaluation import compute_binary_metrics
from memowatch.plans import evaluation, learning, text
from memowatch.session import create_local_dataframe
from tests.support import (
    MEDIUM,
    SqlReference,
    assert_tables_equal,
    make_input_folder,
    make_payment,
    roc_auc,
)


@pytest.mark.parametrize(
    ("job", "lag"),
    [(learning.train_long_classifier, 2), (learning.train_short_classifier, 0)],
)
def test_classifiers_meet_auc_threshold_on_held_out_month(spark, tmp_path, job, lag):
    scores = job(spark, MEDIUM, str(tmp_path)).toPandas()
    assert np.allclose(scores.probability_abuse + scores.probability_non_abuse, 1)
    assert scores.label.isna().any()
    auc = roc_auc(scores.label, scores.probability_abuse.round(9))
    assert auc >= 0.8
    assert Output(spark, tmp_path / "metrics").read().first().roc_auc == pytest.approx(
        auc
    )

    saved_model = load_classifier(spark, str(tmp_path / "model"))
    assert (saved_model.inputs, len(saved_model.scale.bounds)) == (
        feature_names(lag),
        38,
    )

    # Scaling statistics are saved with the model, so scoring only the recent months gives the same results.
    tables = Tables(spark, MEDIUM)
    rescored_df = score_payments(
        tables.payments.where("tx_date >= '2023-12'"),
        tables.text_models,
        saved_model,
        Request(lag=lag),
    )
    merged = scores.merge(rescored_df.toPandas(), on=PAIR_KEYS, how="outer")
    assert np.allclose(merged.probability_abuse_x, merged.probability_abuse_y)


def test_cross_validation_groups_folds_by_sender(spark, tmp_path):
    scores = learning.cross_validate_classifier(spark, MEDIUM, str(tmp_path)).toPandas()
    assert scores.groupby("sender_id").fold.nunique().max() == 1
    assert (
        scores.drop_duplicates("sender_id")
        .fold.value_counts(normalize=True)
        .between(0.1, 0.3)
        .all()
    )
    assert roc_auc(scores.label, scores.probability_abuse) >= 0.79
    fold_metrics = Output(spark, tmp_path).read().collect()
    assert sorted(row.fold for row in fold_metrics if row.roc_auc > 0.7) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, 0, 202401, i / 40, int(i >= 20)) for i in range(40)]
    return create_local_dataframe(
        spark,
        rows,
        "sender_id int, receiver_id int, year_month int, x double, label int",
    )


def test_training_requires_both_classes(examples):
    negatives_df = examples.where("label = 0")
    for train_fn in (
        fit_logistic,
        out_of_fold_scores,
        lambda *args: train_classifier(*args, Scale({}, 0)),
    ):
        with pytest.raises(ModelError, match="0 confirmed"):
            train_fn(negatives_df, ["x"])


def test_train_classifier_accepts_custom_mllib_estimator(examples):
    classifier = train_classifier(
        examples, ["x"], Scale({}, 0), LogisticRegression(maxIter=5)
    )
    assert all(
        (row.probability_abuse > 0.5) == row.label
        for row in classifier.predict(examples).collect()
    )


def test_refitted_weights_minimise_objective(spark, folder, expected, tmp_path):
    fit_rows = learning.refit_model_weights(spark, folder, str(tmp_path)).collect()
    model = load_classifier(spark, str(tmp_path))
    training_data = expected.query(
        """SELECT list(x ORDER BY feature) AS x, label
           FROM feature_values JOIN verdicts USING (sender_id, receiver_id, year_month)
           WHERE coalesce(back, 0) = 0 GROUP BY sender_id, receiver_id, year_month, label""",
        "feature_values",
        "verdicts",
    )
    features = np.array(training_data["x"].to_pylist())
    labels = training_data["label"].to_numpy()
    weights = np.array([*model.weights.values()])
    probs = 1 / (1 + np.exp(-model.bias - features @ weights))
    objective = (
        -np.log(np.where(labels == 1, probs, 1 - probs)).mean()
        + 0.005 * weights @ weights
    )
    assert (len(fit_rows), fit_rows[0].examples, fit_rows[0].objective) == (
        60,
        len(labels),
        pytest.approx(objective, rel=1e-9),
    )
    gradient = [
        *((probs - labels) @ features / len(labels) + 0.01 * weights),
        (probs - labels).mean(),
    ]
    assert np.abs(gradient).max() < 1e-4


def test_anomaly_scores_match_numpy(spark, folder, expected):
    scaled = expected["scaled_relationship_months"].to_pandas().sort_values(PAIR_KEYS)
    history = scaled.query("year_month < 202402")[LAGGED_FEATURES].to_numpy()
    latest = scaled.query("year_month == 202402")[LAGGED_FEATURES].to_numpy()
    centered = latest - history.mean(axis=0)
    covariance = np.cov(history.T, bias=True) + 0.001 * np.eye(20)
    actual = (
        learning.relationship_anomalies(spark, folder).toPandas().sort_values(PAIR_KEYS)
    )
    squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
    assert actual.anomaly_score.to_numpy() == pytest.approx(
        squared_mahalanobis, rel=1e-9
    )

    scaled_df = spark.createDataFrame(expected["scaled_relationship_months"])
    assert compute_anomaly_scores(scaled_df.where("false"), scaled_df).count() == 0


@pytest.mark.parametrize("values", [[0.5], [0.5, 0.5, 1.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, values):
    pairs_df = create_local_dataframe(
        spark, enumerate(values), "sender_id int, x double"
    )
    features_df = pairs_df.selectExpr(
        "sender_id", "0 AS receiver_id", *(f"x AS {name}" for name in LAGGED_FEATURES)
    )
    assignments_df, profiles_df = cluster_pairs(features_df)
    assert [row.squared_distance for row in assignments_df.collect()] == [0] * len(
        values
    )
    assert profiles_df.count() == len(set(values))


def test_trained_toxicity_model_meets_auc_threshold_on_held_out_messages(spark):
    scores = learning.train_toxicity_model(spark, MEDIUM).toPandas()
    held_out = (
        pq.read_table(f"{MEDIUM}/rated_messages.parquet").to_pandas().query("held_out")
    )
    assert sorted(scores.message_id) == sorted(held_out.message_id)
    labeled = held_out.dropna(subset="toxic_classes").merge(scores)
    for class_name in TOXICITY_CLASSES:
        assert (
            roc_auc(
                [class_name in classes for classes in labeled.toxic_classes],
                labeled[class_name],
            )
            >= 0.9
        )


def test_trained_emotion_model_meets_accuracy_threshold_on_held_out_messages(spark):
    predictions = learning.train_emotion_model(spark, MEDIUM).toPandas()
    assert set(predictions.predicted_emotion) == set(EMOTIONS)
    assert predictions.dropna().eval("rated_emotion == predicted_emotion").mean() >= 0.7


def test_models_trained_on_class_subset_can_replace_defaults(spark, models, tmp_path):
    # Synthetic labels in which most classes never occur.
    rows = [
        ("grr", ["threat", None], "anger"),
        ("yay", [], "joy"),
        ("", None, None),
    ] * 10
    messages_df = create_local_dataframe(
        spark,
        rows,
        "tx_description string, toxic_classes array<string>, rated_emotion string",
    )
    input_dir = make_input_folder(
        tmp_path,
        payments=[
            make_payment(1, "GRR", 1, 2, None),
            make_payment(2, "yay", 1, 2, None),
        ],
    )

    toxicity_model = TokenWeightModel(
        train_toxicity_weights(messages_df, models.splitter)
    )
    toxic_row, benign_row = (
        text.toxicity_scores(spark, input_dir, toxicity_model)
        .orderBy("txn_id")
        .collect()
    )
    assert toxic_row.threat > 0.5 > benign_row.threat > toxic_row.insult
    emotion_model = TokenWeightModel(
        train_emotion_weights(messages_df, models.splitter)
    )
    assert [
        row.emotion
        for row in sorted(
            text.emotion_labels(spark, input_dir, emotion_model).collect()
        )
    ] == ["anger", "joy"]


def test_learns_weight_for_rare_token_in_large_vocabulary(spark, models):
    # Synthetic labels: 120,000 benign terms that occur twice each, and one insult that occurs once.
    benign_df = spark.range(240_000).selectExpr(
        "translate(hex(id DIV 2), '0123456789', 'ghijklmnop')", "array()"
    )
    insult_df = create_local_dataframe(
        spark,
        [("zzyzx", ["insult"])],
        "tx_description string, toxic_classes array<string>",
    )
    weights_df = train_toxicity_weights(
        insult_df.union(benign_df), models.splitter
    ).where("class_name = 'insult'")
    assert weights_df.count() == 120_002
    assert [row.token for row in weights_df.where("weight > 1").collect()] == ["zzyzx"]


def test_retrained_classifier_is_used_for_scores_queue_transcripts_and_thresholds(
    spark, folder, expected, tmp_path
):
    result_df = learning.retrained_casework(spark, folder, str(tmp_path))
    keys = [*PAIR_KEYS, "year_month"]
    assert_tables_equal(
        result_df.select(keys), expected["backfill_monthly_scores"].select(keys)
    )
    scores_sql = """SELECT *, 1 - probability_abuse AS probability_non_abuse, 'long' AS model_name,
                       year_month = 202402 AS is_latest FROM retrained"""
    expected = SqlReference(folder, model_scores=scores_sql)
    expected.db.register(
        "retrained",
        result_df.select(*PAIR_KEYS, "year_month", "probability_abuse").toArrow(),
    )

    for subdir, job in [
        ("queue", "review_queue_evidence"),
        ("transcripts", "case_transcripts"),
    ]:
        assert_tables_equal(Output(spark, tmp_path / subdir).read(), expected[job])
    assert_tables_equal(
        evaluation.threshold_sweep(spark, folder, str(tmp_path / "model")),
        expected["threshold_sweep"],
    )
    assert_tables_equal(
        Output(spark, tmp_path / "thresholds").read(), expected["threshold_sweep"]
    )
    evidence_df = result_df.selectExpr(
        "queue_position", "posexplode(evidence_txn_ids)"
    ).toDF("position", "no", "txn_id")
    assert_tables_equal(
        evidence_df,
        expected.query(
            "SELECT position, evidence_no - 1 AS no, txn_id FROM review_queue_evidence"
        ),
    )
    assert (
        result_df.selectExpr("sum(transcript_lines)").first()[0]
        == expected["case_transcripts"].num_rows
    )
    assert result_df.where(
        "(year_month = 202402) = (transcript_lines IS NULL)"
    ).isEmpty()


@pytest.fixture(scope="module")
def judged_messages(folder) -> list[dict]:
    """Return the rated messages joined with predictions from the SQL reference text models."""
    payments_sql = f"""SELECT message_id AS txn_id, text AS tx_description, 1 AS sender_id, 2 AS receiver_id,
                             NULL AS tx_date, '1' AS amount, NULL AS posted_at FROM '{folder}/rated_messages.parquet'"""
    predictions_sql = """SELECT m.*, t.*, e.emotion AS predicted
                FROM rated_messages m JOIN toxicity_scores t ON txn_id = message_id
                JOIN emotion_labels e USING (txn_id)"""
    return (
        SqlReference(folder, payments=payments_sql)
        .query(predictions_sql, "toxicity_scores", "emotion_labels")
        .to_pylist()
    )


def test_toxicity_metrics_match_brute_force(spark, folder, judged_messages):
    labeled = [
        message for message in judged_messages if message["toxic_classes"] is not None
    ]
    rows = evaluation.toxicity_scorer_check(spark, folder).collect()
    assert sorted(row.class_name for row in rows) == sorted(TOXICITY_CLASSES)
    for class_name, *confusion_counts, auc in rows:
        labels, scores = [class_name in m["toxic_classes"] for m in labeled], [
            round(m[class_name], 9) for m in labeled
        ]
        counts = Counter(
            (score >= 0.5, label) for score, label in zip(scores, labels, strict=True)
        )
        assert confusion_counts == [
            counts[True, True],
            counts[True, False],
            counts[False, True],
            counts[False, False],
        ]
        assert auc == pytest.approx(roc_auc(labels, scores))


def test_emotion_confusion_matrix_matches_brute_force(spark, folder, judged_messages):
    cell_counts = Counter(
        (message["emotion"], message["predicted"]) for message in judged_messages
    )
    label_totals = Counter(message["emotion"] for message in judged_messages)
    expected_rows = [
        (a, b, cell_counts[a, b], cell_counts[a, b] / label_totals[a])
        for a in EMOTIONS
        for b in EMOTIONS
    ]
    assert (
        sorted(map(tuple, evaluation.emotion_confusion(spark, folder).collect()))
        == expected_rows
    )


def test_metrics_with_zero_denominator_are_null(spark):
    predictions_df = create_local_dataframe(
        spark, [("cleared only", 0.2, 0)], "model string, score double, label int"
    )
    for row in compute_binary_metrics(
        predictions_df, "model", ["cleared only", "no examples"]
    ).collect():
        assert (
            row.true_positives,
            row.precision,
            row.recall,
            row.f1,
            row.auc_pr,
            row.roc_auc,
        ) == (0, *[None] * 5)
