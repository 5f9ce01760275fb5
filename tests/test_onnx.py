"""Tests for models imported from ONNX files. Uses synthetic checkpoints and messages."""

import json
import math
from dataclasses import replace

import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from memowatch import Output, Tables, load_classifier
from memowatch.cli import main
from memowatch.columns import EMOTIONS, TOXICITY_CLASSES
from memowatch.errors import MissingColumnsError, ModelError
from memowatch.models import onnx_graphs
from memowatch.models.onnx_export import serialize_logistic_classifier
from memowatch.models.onnx_models import OnnxTextModel
from memowatch.models.signal import Signal
from memowatch.operators.prepare import usable_deliveries
from memowatch.operators.relationships import pair_months
from memowatch.plans import scoring, text
from memowatch.session import MAX_GROUP_ROWS_KEY
from tests.onnx_files import make_text_checkpoint
from tests.support import (
    SqlReference,
    assert_tables_equal,
    make_input_folder,
    make_payment,
)

TEXTS = [None, "rent", "id1iot", "youareanidiot", "rent " * 2000 + "idiot", "happy"]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    rows = [
        make_payment(txn_id, message, 1, 2, None)
        for txn_id, message in enumerate(TEXTS)
    ]
    return make_input_folder(tmp_path_factory.mktemp("onnx"), payments=rows * 2)


def save(path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


def test_toxicity_checkpoint_scores_untruncated_cleaned_text_and_maps_classes_by_name(
    spark, tables, tmp_path
):
    classes = ["unrelated", *reversed(TOXICITY_CLASSES)]
    embeddings = {
        "<bias>": [-2.0] * 8,
        "idiot": [5.0 * (name == "insult") for name in classes],
    }
    rows = text.neural_toxicity_scores(
        spark, tables, save(tmp_path, make_text_checkpoint(classes, embeddings))
    ).collect()
    assert list(rows[0].asDict()) == ["txn_id", *TOXICITY_CLASSES]
    logits = [-2, -2, 3, 3, 3, -2]
    assert [row.insult for row in sorted(rows)] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )
    assert len({row.threat for row in rows}) == 1


def test_emotions_missing_from_checkpoint_default_to_zero(spark, tables, tmp_path):
    checkpoint = make_text_checkpoint(
        ["joy", "anger"], {"<bias>": [1.0, 0.0], "idiot": [0.0, 3.0]}
    )
    rows = sorted(
        text.neural_emotion_labels(spark, tables, save(tmp_path, checkpoint)).collect()
    )
    assert [row.emotion for row in rows] == [
        "joy",
        "joy",
        "anger",
        "anger",
        "anger",
        "joy",
    ]
    assert all(
        row[row.emotion] == 1 and sum(row[2:]) == 1 and row.neutral == 0 for row in rows
    )


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "fetched"])
def test_external_weights_file_is_distributed_to_executors(
    spark, tables, tmp_path, monkeypatch, mounted
):
    files = make_text_checkpoint(
        ["joy", "anger"], {"<bias>": [1.0, 0.0], "idiot": [0.0, 3.0]}
    )
    options = onnxruntime.SessionOptions()
    options.graph_optimization_level = (
        onnxruntime.GraphOptimizationLevel.ORT_DISABLE_ALL
    )
    options.optimized_model_filepath = str(tmp_path / "model.onnx")
    options.add_session_config_entry(
        "session.optimized_model_external_initializers_file_name", "model.onnx_data"
    )
    options.add_session_config_entry(
        "session.optimized_model_external_initializers_min_size_in_bytes", "16"
    )
    onnxruntime.InferenceSession(files.pop("model.onnx"), options)
    assert (tmp_path / "model.onnx_data").stat().st_size > 0
    if not mounted:
        monkeypatch.setattr(
            onnx_graphs, "new_folder", lambda *_: f"viewfs://remote{tmp_path}/shipped"
        )

    rows = sorted(
        text.neural_emotion_labels(spark, tables, save(tmp_path, files)).collect()
    )
    assert [row.emotion for row in rows] == [
        "joy",
        "joy",
        "anger",
        "anger",
        "anger",
        "joy",
    ]


def test_onnx_model_works_alongside_other_text_models(spark, tables, models, tmp_path):
    onnx_model = OnnxTextModel.from_folder(
        spark, save(tmp_path, make_text_checkpoint(TOXICITY_CLASSES, {}))
    )
    deliveries_df = usable_deliveries(
        Tables(spark, tables).payments.withColumn("tx_date", col("posted_at"))
    )
    row = pair_months(deliveries_df, replace(models, toxicity=onnx_model)).first()
    assert (row.num_trans_sum, row.threat_percentile, row.number_words_max) == (
        len(TEXTS),
        0.5,
        2001,
    )


def compute_max_logits(checkpoint: dict, texts: list[str]) -> dict[str, np.ndarray]:
    """Return per-class logits for each text, running one token window at a time and taking the maximum."""
    session = onnxruntime.InferenceSession(checkpoint["graph"])
    tokenizer = Tokenizer.from_str(checkpoint["tokenizer"])
    chunk_size, cls_id, sep_id = checkpoint["window_tokens"] - 2, *map(
        tokenizer.token_to_id, ["[CLS]", "[SEP]"]
    )

    def predict_logits(message: str) -> np.ndarray:
        token_ids = tokenizer.encode(message, add_special_tokens=False).ids
        windows = [
            np.array([[cls_id, *token_ids[i : i + chunk_size], sep_id]])
            for i in range(0, len(token_ids) or 1, chunk_size)
        ]
        feeds = [
            {"input_ids": window, "attention_mask": np.ones_like(window)}
            for window in windows
        ]
        return np.max([session.run(None, feed)[0][0] for feed in feeds], axis=0)

    return dict(
        zip(
            checkpoint["class_names"],
            np.array(list(map(predict_logits, texts))).T,
            strict=True,
        )
    )


def test_end_to_end_scoring_with_stored_checkpoints_matches_reference(
    spark, folder, expected, tmp_path
):
    cleaned = expected["clean_descriptions"].to_pydict()
    checkpoints = expected.query(
        "FROM text_checkpoints ORDER BY checkpoint_name"
    ).to_pylist()
    emotion_logits, toxicity_logits = (
        compute_max_logits(checkpoint, cleaned["processed_description"])
        for checkpoint in checkpoints
    )
    labels = np.array(list(emotion_logits))[
        np.argmax(list(emotion_logits.values()), axis=0)
    ]
    toxicity_scores = {
        name: 1 / (1 + np.exp(-toxicity_logits[name])) for name in TOXICITY_CLASSES
    }
    emotion_flags = {name: (labels == name).astype("int32") for name in EMOTIONS}

    reference = SqlReference(
        folder,
        toxicity_scores="FROM neural_toxicity",
        emotion_labels="FROM neural_emotion",
    )
    reference.db.register(
        "neural_toxicity", pa.table({"txn_id": cleaned["txn_id"], **toxicity_scores})
    )
    reference.db.register(
        "neural_emotion",
        pa.table({"txn_id": cleaned["txn_id"], "emotion": labels, **emotion_flags}),
    )
    assert_tables_equal(
        scoring.neural_abuse_scores(spark, folder), reference["abuse_scores_long"]
    )
    main(
        [
            "run",
            "hostile_spells",
            "-t",
            folder,
            "-r",
            str(tmp_path),
            "--toxicity-checkpoint",
            "toxicity",
        ]
    )
    assert_tables_equal(Output(spark, tmp_path).read(), reference["hostile_spells"])


def test_expensive_model_scores_each_distinct_text_once(
    spark, folder, expected, models, configure
):
    configure({MAX_GROUP_ROWS_KEY: 20})
    scored_count = spark.sparkContext.accumulator(0)

    @arrow_udf("double")
    def counting_udf(texts: pa.Array) -> pa.Array:
        scored_count.add(len(texts))
        return pa.repeat(0.5, len(texts))

    class CountingModel:
        def toxicity(self, text):
            results = dict.fromkeys(TOXICITY_CLASSES, "score")
            return Signal(
                per_text={"score": counting_udf(text)}, results=results, costly=True
            )

    pair_months(
        Tables(spark, folder).deliveries.repartition(5),
        replace(models, toxicity=CountingModel()),
    ).collect()
    distinct_texts_sql = "SELECT DISTINCT processed_description FROM clean_descriptions SEMI JOIN prepare_payments USING (txn_id)"
    assert (
        scored_count.value
        == expected.query(
            distinct_texts_sql, "clean_descriptions", "prepare_payments"
        ).num_rows
    )


def test_invalid_checkpoints_are_rejected(spark, tables, tmp_path):
    with pytest.raises(ModelError, match="absent lacks graph, tokenizer, class_names"):
        text.neural_toxicity_scores(spark, tables, "absent")
    with pytest.raises(ModelError, match="lacks config.json, model.onnx"):
        text.neural_toxicity_scores(spark, tables, str(tmp_path))
    save(tmp_path, make_text_checkpoint(TOXICITY_CLASSES[:-1], {}))
    with pytest.raises(ModelError, match="lacks the classes sexual_explicit"):
        text.neural_toxicity_scores(spark, tables, str(tmp_path))
    with pytest.raises(ModelError, match="unknown classes toxicity"):
        text.neural_emotion_labels(spark, tables, str(tmp_path))
    (tmp_path / "config.json").write_text(json.dumps({"id2label": {"0": "joy"}}))
    with pytest.raises(ModelError, match="6 logits but names 1"):
        text.neural_emotion_labels(spark, tables, str(tmp_path))


def test_exported_classifier_matches_stored_classifier_scores(
    spark, folder, expected, tmp_path
):
    model = Tables(spark, folder).classifier("long")
    path = tmp_path / "long.onnx"
    path.write_bytes(
        serialize_logistic_classifier(dict(reversed(model.weights.items())), model.bias)
    )
    assert_tables_equal(
        scoring.score_with_imported_model(spark, folder, str(path)),
        expected["abuse_scores_long"],
    )
    with pytest.raises(MissingColumnsError, match="month_min2_date"):
        scoring.score_with_imported_model(spark, folder, str(path), lag=1)


def test_classifier_without_feature_names_is_rejected(spark, tmp_path):
    (tmp_path / "nameless.onnx").write_bytes(
        serialize_logistic_classifier({"date": 1.0, "neg_max": 1.0}, 0.0, named=False)
    )
    with pytest.raises(ModelError, match="does not name"):
        load_classifier(spark, str(tmp_path / "nameless.onnx"))
