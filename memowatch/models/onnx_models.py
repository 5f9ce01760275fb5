"""User-supplied pretrained models in ONNX format. Requires ``onnxruntime`` and, for text models, ``tokenizers``."""

import hashlib
import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from memowatch.columns import EMOTIONS, TOXICITY_CLASSES
from memowatch.errors import ModelError
from memowatch.functions.fragments import argmax_label, sigmoid
from memowatch.models.linear_algebra import build_input_array
from memowatch.models.onnx_graphs import Graph
from memowatch.models.signal import Signal
from memowatch.sources.storage import Folder

CHECKPOINT_FILES = ["config.json", "model.onnx", "tokenizer.json"]
DEFAULT_WINDOW = 512
# A batch holds ``batch_size`` windows of up to this many tokens, or fewer longer ones. Attention memory is quadratic
# in the window length, and the runtime does not release the memory allocated for its largest batch.
SHORT_WINDOW = 16


def _build_text_scorer(
    graph: Graph, tokenizer_json: str, max_length: int, batch_size: int
) -> Callable:
    """Build a function that maps texts to logits, max-pooling over the consecutive windows of a long text."""
    from tokenizers import Tokenizer

    session = graph.session()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    input_names = [model_input.name for model_input in session.get_inputs()]
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_content_tokens = max_length - tokenizer.num_special_tokens_to_add(False)

    def predict_logits(batch: Sequence[str]) -> np.ndarray:
        unique_texts, inverse_indices = np.unique(
            np.asarray(batch, dtype=object), return_inverse=True
        )
        # Bucket windows by length to avoid spending compute on padding.
        windows_by_length = {}
        for text_index, text in enumerate(unique_texts):
            raw_encoding = tokenizer.encode(text, add_special_tokens=False)
            raw_encoding.truncate(max_content_tokens)
            encoding = tokenizer.post_process(raw_encoding)
            for window in [encoding, *encoding.overflowing]:
                windows_by_length.setdefault(len(window), []).append(
                    (text_index, window.ids)
                )

        text_indices, outputs = [], []
        for length, windows in windows_by_length.items():
            windows_per_batch = max(
                batch_size * SHORT_WINDOW // max(length, SHORT_WINDOW), 1
            )
            for start in range(0, len(windows), windows_per_batch):
                batch_text_indices, ids = zip(
                    *windows[start : start + windows_per_batch], strict=True
                )
                ids = np.array(ids, dtype=np.int64)
                feed = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                outputs.append(
                    session.run(None, {name: feed[name] for name in input_names})[0]
                )
                text_indices.extend(batch_text_indices)
        max_logits = np.full((len(unique_texts), outputs[0].shape[1]), -np.inf)
        np.maximum.at(max_logits, text_indices, np.concatenate(outputs))
        if not np.isfinite(max_logits).all():
            raise ArithmeticError("the text model returned a logit that is not finite")
        return max_logits[inverse_indices]

    return predict_logits


class OnnxTextModel:
    """A neural toxicity or emotion classifier whose ``graph`` maps token ids to one logit per class.

    The constructor scores a sample text, so a broken checkpoint fails before any payments are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        graph: Graph,
        tokenizer: str,
        classes: Sequence[str],
        window_tokens: int = DEFAULT_WINDOW,
        batch_size: int = 64,
    ):
        self.classes = list(classes)
        scorer_args = (tokenizer, window_tokens, batch_size)
        digest_input = repr((graph.digest, tokenizer, self.classes, window_tokens))
        self.digest = hashlib.sha256(digest_input.encode()).hexdigest()[:16]
        num_logits = _build_text_scorer(graph, *scorer_args)(["hello"]).shape[1]
        if num_logits != len(self.classes):
            raise ModelError(
                f"the checkpoint gives {num_logits} logits but names {len(self.classes)} classes"
            )
        args_broadcast = spark.sparkContext.broadcast(scorer_args)
        self._logits = predict_batch_udf(
            lambda: _build_text_scorer(graph, *args_broadcast.value),
            return_type=ArrayType(DoubleType()),
            batch_size=64 * batch_size,
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "OnnxTextModel":
        """Load the ``CHECKPOINT_FILES``. The config must define ``id2label``; ``window_tokens`` is optional."""
        checkpoint_folder = Folder(spark, folder)
        if missing_files := [
            name for name in CHECKPOINT_FILES if not checkpoint_folder.has(name)
        ]:
            raise ModelError(
                f"the checkpoint {folder} lacks {', '.join(missing_files)}"
            )
        config = json.loads(checkpoint_folder.read_bytes("config.json"))
        tokenizer = checkpoint_folder.read_bytes("tokenizer.json")
        graph = Graph.of_file(checkpoint_folder, "model.onnx")
        id2label = config.get("id2label", {})
        classes = [id2label[label_id] for label_id in sorted(id2label, key=int)]
        return cls(
            spark,
            graph,
            tokenizer.decode(),
            classes,
            config.get("window_tokens", DEFAULT_WINDOW),
        )

    @classmethod
    def from_table(cls, checkpoints_df: DataFrame, name: str) -> "OnnxTextModel":
        """Load the row whose ``checkpoint_name`` is ``name`` from a table with the ``text_checkpoints`` schema."""
        row = checkpoints_df.where(checkpoints_df["checkpoint_name"] == name).first()
        if missing_fields := [
            field
            for field in ("graph", "tokenizer", "class_names")
            if not (row and row[field])
        ]:
            raise ModelError(f"the checkpoint {name} lacks {', '.join(missing_fields)}")
        spark = checkpoints_df.sparkSession
        window_tokens = row.window_tokens or DEFAULT_WINDOW
        return cls(
            spark,
            Graph.of_bytes(spark, bytes(row.graph)),
            row.tokenizer,
            row.class_names,
            window_tokens,
        )

    def toxicity(self, text: Column) -> Signal:
        missing_classes = [
            name for name in TOXICITY_CLASSES if name not in self.classes
        ]
        if missing_classes:
            raise ModelError(
                f"the toxicity checkpoint lacks the classes {', '.join(missing_classes)}"
            )
        scores = {
            name: sigmoid(f"toxicity_logits[{self.classes.index(name)}]")
            for name in TOXICITY_CLASSES
        }
        return Signal(
            per_text={"toxicity_logits": self._logits(text)},
            results=scores,
            costly=True,
        )

    def emotion(self, text: Column) -> Signal:
        """Build the emotion signal. Any of the seven emotions missing from the checkpoint are never predicted."""
        unknown_classes = [name for name in self.classes if name not in EMOTIONS]
        if unknown_classes:
            raise ModelError(
                f"the emotion checkpoint has the unknown classes {', '.join(unknown_classes)}"
            )
        label = argmax_label("emotion_logits", self.classes)
        return Signal(
            per_text={"emotion_logits": self._logits(text)},
            results={"emotion": label},
            costly=True,
        )


def _build_tabular_scorer(graph: Graph) -> Callable:
    """Build a function that maps a feature matrix to the probability of the last class."""
    session = graph.session()
    model_inputs = session.get_inputs()

    def predict_proba(features: np.ndarray) -> np.ndarray:
        columns = np.hsplit(features, len(model_inputs))
        feed = {
            model_input.name: column.astype(
                np.float64 if model_input.type == "tensor(double)" else np.float32
            )
            for model_input, column in zip(model_inputs, columns, strict=True)
        }
        class_probs = session.run(None, feed)[-1]
        if isinstance(class_probs, list):
            class_probs = np.array(
                [[row[label] for label in sorted(row)] for row in class_probs]
            )
        return class_probs.reshape(len(features), -1)[:, -1].astype(np.float64)

    return predict_proba


class OnnxClassifier:
    """A tabular classifier whose last output holds the class probabilities, with abuse as the last class.

    The model must either have one named input per feature, or take a single matrix and list
    its column names as JSON under the metadata key ``feature_names``.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder, _, name = path.rpartition("/")
        self._graph = Graph.of_file(Folder(spark, folder or "."), name)
        session = self._graph.session()
        model_inputs = session.get_inputs()
        feature_names_json = session.get_modelmeta().custom_metadata_map.get(
            "feature_names"
        )
        self.inputs = (
            json.loads(feature_names_json)
            if feature_names_json
            else [model_input.name for model_input in model_inputs]
        )
        if sum(model_input.shape[-1] for model_input in model_inputs) != len(
            self.inputs
        ):
            raise ModelError(f"{path} does not name each of its features")

    def predict(self, features_df: DataFrame) -> DataFrame:
        graph = self._graph
        probability_udf = predict_batch_udf(
            lambda: _build_tabular_scorer(graph),
            return_type=DoubleType(),
            batch_size=10_000,
            input_tensor_shapes=[[len(self.inputs)]],
        )
        return features_df.withColumn(
            "probability_abuse", probability_udf(build_input_array(self.inputs))
        )
