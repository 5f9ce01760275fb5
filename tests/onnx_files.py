"""A minimal ONNX text classifier for tests."""

import json

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from memowatch.models.onnx_export import graph


def make_text_checkpoint(
    classes: list[str], embeddings: dict[str, list[float]]
) -> dict[str, bytes]:
    """Build checkpoint files for a classifier that sums word embeddings. Each window starts with a ``<bias>`` token."""
    embeddings = {
        "<unknown>": [0.0] * len(classes),
        "<bias>": [0.0] * len(classes),
        **embeddings,
    }
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(embeddings)}, "<unknown>"
        )
    )
    letters_only = normalizers.Replace(Regex("[^A-Za-z]+"), " ")
    tokenizer.normalizer = normalizers.Sequence([letters_only, normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "<bias> $A", special_tokens=[("<bias>", 1)]
    )
    embedding_matrix = np.array(list(embeddings.values()), dtype=np.float32)
    model = graph(
        [
            ("Gather", ["table", "input_ids"], "rows"),
            ("ReduceSum", ["rows", "axis"], "sum"),
            ("Squeeze", ["sum", "axis"], "logits"),
        ],
        {"table": embedding_matrix, "axis": np.array([1])},
        [
            ("input_ids", "int64", ["texts", "tokens"]),
            ("attention_mask", "int64", ["texts", "tokens"]),
        ],
        ("logits", "float32", ["texts", embedding_matrix.shape[1]]),
        {},
    )
    config = {"id2label": dict(enumerate(classes))}
    return {
        "model.onnx": model,
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps(config).encode(),
    }
