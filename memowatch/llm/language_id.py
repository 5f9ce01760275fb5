"""Identify languages using averaged, hashed subword embeddings and a linear softmax (Joulin et al., EACL 2017).

The model is trained with stochastic gradient descent on a bounded sample of variable-length excerpts;
inference uses the full text. A fifth of the sampled documents are held out for confidence calibration,
so a score estimates the probability that the prediction is correct and can be thresholded for rejection.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    substr,
    when,
    xxhash64,
)

from memowatch.errors import ModelError
from memowatch.functions.text import null_to_empty
from memowatch.llm.arrays import (
    Words,
    rebatch_by_size,
    segment_offsets,
    positions_in_segments,
    segment_sums,
)
from memowatch.llm.tables import sanitize_utf8, materialize, uniform
from memowatch.sources.storage import Folder, Output

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 2000
BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 5
SHORTEST_EXCERPT = 8
LONGEST_EXCERPT = 512
EXCERPTS_PER_DOCUMENT = 32
# Each epoch uses every excerpt once. Small samples get extra epochs to reach the minimum number of steps.
EPOCHS = 3
FEWEST_STEPS = 1500
EXCERPTS_PER_STEP = 32
EMBEDDING_RATE, OUTPUT_RATE = 2.0, 0.02
CALIBRATION_FRACTION = 0.2
BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language ID model. Its size is set by the constants above, independent of corpus size."""

    languages: np.ndarray
    embeddings: np.ndarray
    """Embedding matrix with one row per dimension and one column per subword hash bucket."""
    weights: np.ndarray
    calibration: np.ndarray
    """The logit scale for long texts, and the length exponent that reduces it for shorter texts."""

    def save(self, output: Output) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **asdict(self))
        with output.new_edition() as folder:
            Folder(output.spark, folder).write_bytes("model.npz", buffer.getvalue())

    @classmethod
    def load(cls, output: Output) -> "LanguageIdentifier":
        return cls(
            **np.load(
                io.BytesIO(
                    Folder(output.spark, output.current()).read_bytes("model.npz")
                )
            )
        )


def train_identifier(
    labelled: DataFrame,
    sample_size: int = 24_000,
    seed: int = 0,
    longest_excerpt: int | None = LONGEST_EXCERPT,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` excerpts, balanced across languages.

    Rows without a language or without any letters are ignored, and duplicate texts count once. The
    sample depends on ``seed`` and the texts, not on row order. Excerpts have up to ``longest_excerpt``
    characters; with None, an excerpt may be a whole text and the sample's size in bytes is unbounded.
    Raises ``ModelError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    valid_df = labelled.where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    ).select("lang", "text")
    sample = _sample_excerpts(valid_df, sample_size, seed, longest_excerpt)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    weights = rng.standard_normal((DIMENSIONS, len(languages)), np.float32)
    # Zero-initialise the embeddings so that unseen subwords contribute nothing and unknown scripts are rejected.
    model = LanguageIdentifier(
        languages,
        np.zeros((DIMENSIONS, 2**BUCKET_BITS), np.float32),
        weights,
        np.array([1, 0]),
    )
    if len(languages) < 2:
        return model

    held_out = sample["aside"].to_numpy()
    held_out = held_out & np.isin(labels, labels[~held_out])
    texts = sample["excerpt"].combine_chunks()
    _train_sgd(model, texts.filter(~held_out), labels[~held_out], rng)
    return (
        _calibrate_temperature(model, texts.filter(held_out), labels[held_out])
        if held_out.any()
        else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its ``score`` and a ``rejected`` flag to each row.

    Only the ``text`` column is used. A row is rejected unless its score exceeds ``min_score``. A text that is
    null or has no letters is labelled ``und``, scores 0 and is rejected. A model trained on no languages predicts
    ``und`` for every row and, having no basis for rejection, accepts any text that contains a letter. Ties
    go to the first language in code point order.
    """
    has_letter = null_to_empty("text").rlike(LETTER_PATTERN)
    if not len(model.languages):
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "rejected": ~has_letter}
        )
    predictions = documents.withColumn(
        "score", _predict_language(model, sanitize_utf8("text"))
    )
    score = when(has_letter, col("score.score")).otherwise(0.0)
    language = when(has_letter, col("score.language")).otherwise(UNDETERMINED)
    return predictions.withColumns(
        {
            "lang_pred": language,
            "score": score,
            "rejected": ~has_letter | (score <= min_score),
        }
    )


def drop_rejected(
    documents: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the others unchanged."""
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), model, min_score
    )
    return predictions.where("NOT rejected").select("row.*")


def _sample_excerpts(
    documents: DataFrame, sample_size: int, seed: int, longest_excerpt: int | None
) -> pa.Table:
    """Sample excerpts at random offsets in the texts, with log-uniformly distributed lengths."""
    text_hash = xxhash64(lit(seed), "text")
    counts = materialize(
        documents.groupBy("lang").agg(count_distinct(text_hash).alias("count")),
        "languages",
    )
    num_languages = counts.count()
    if num_languages > MAX_LANGUAGES:
        raise ModelError(
            f"lang has {num_languages} values, but a model holds at most {MAX_LANGUAGES} languages"
        )
    sampling_rate = least(
        sample_size / max(num_languages, 1) / col("count"), lit(EXCERPTS_PER_DOCUMENT)
    )
    draws = posexplode(
        array_repeat(text_hash, floor(sampling_rate + uniform(text_hash)).cast("int"))
    )
    sampled = documents.join(broadcast(counts), "lang").select(
        "lang", "text", draws.alias("draw", "document")
    )

    def salted_uniform(salt: str) -> Column:
        return uniform("document", "draw", lit(salt))

    max_length = lit(longest_excerpt) if longest_excerpt else F.length("text")
    length = (
        SHORTEST_EXCERPT
        * F.pow(max_length / SHORTEST_EXCERPT, salted_uniform("length"))
    ).cast("int")
    start = (
        greatest(F.length("text") - length + 1, lit(0)) * salted_uniform("start")
    ).cast("int") + 1
    held_out = uniform("document", lit("aside")) < CALIBRATION_FRACTION
    excerpts = sampled.select(
        salted_uniform("order"),
        "lang",
        sanitize_utf8(substr("text", start, length)),
        held_out,
    ).distinct()
    return (
        excerpts.toDF("order", "lang", "excerpt", "aside")
        .orderBy("order", "lang")
        .limit(sample_size)
        .toArrow()
    )


def _hash_subwords(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords' hash buckets and the subword count per text. Subwords may include word boundaries."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    lengths = pc.utf8_length(normalized).to_numpy() + 2
    joined = (
        " "
        + "  ".join(normalized.to_numpy(zero_copy_only=False))
        + " " * LONGEST_SUBWORD
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    num_chars = lengths.sum()
    is_letter = code_points != ord(" ")

    buckets = np.empty((num_chars, LONGEST_SUBWORD), np.uint32)
    valid = np.empty((num_chars, LONGEST_SUBWORD), bool)
    hashes = np.zeros(num_chars, np.uint32)
    within_word = is_letter[:num_chars]
    for offset in range(LONGEST_SUBWORD):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + num_chars]
        ) * np.uint32(0x9E3779B1)
        if offset == 1:
            within_word = within_word | is_letter[1 : 1 + num_chars]
        elif offset > 1:
            within_word = within_word & is_letter[offset - 1 : offset - 1 + num_chars]
        buckets[:, offset], valid[:, offset] = hashes >> (32 - BUCKET_BITS), within_word
    return buckets[valid], segment_sums(valid.ravel(), lengths * LONGEST_SUBWORD)


def _mean_pool_subwords(
    embeddings: np.ndarray, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean subword embedding and its subword count."""
    words = Words.of(texts)
    buckets, subwords_per_word = _hash_subwords(words.distinct)
    counts = segment_sums(subwords_per_word[words.sequence], words.lengths)
    word_sums = (
        segment_sums(row.take(buckets), subwords_per_word) for row in embeddings
    )
    text_sums = [
        segment_sums(row.take(words.sequence), words.lengths) for row in word_sums
    ]
    return np.stack(text_sums, axis=1) / np.maximum(counts, 1)[:, None], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _calibrated_probabilities(
    logits: np.ndarray, counts: np.ndarray, calibration: np.ndarray
) -> np.ndarray:
    """Return calibrated probabilities. Length beyond the default maximum excerpt length adds no confidence."""
    scale, exponent = calibration
    length_ratio = np.minimum(counts / (LONGEST_EXCERPT * LONGEST_SUBWORD), 1)
    return _softmax(logits * (scale * length_ratio**exponent)[:, None])


def _shuffled_batches(num_excerpts: int, rng: np.random.Generator) -> list[np.ndarray]:
    steps_per_epoch = math.ceil(num_excerpts / EXCERPTS_PER_STEP)
    epochs = max(EPOCHS, math.ceil(FEWEST_STEPS / steps_per_epoch))
    return [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(num_excerpts), steps_per_epoch)
    ]


def _train_sgd(
    model: LanguageIdentifier,
    texts: pa.StringArray,
    labels: np.ndarray,
    rng: np.random.Generator,
):
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    buckets, counts = _hash_subwords(texts)
    offsets = segment_offsets(counts)
    batches = _shuffled_batches(len(labels), rng)
    for step, batch in enumerate(batches):
        sizes = counts[batch]
        bucket_ids, columns = np.unique(
            buckets[np.repeat(offsets[batch], sizes) + positions_in_segments(sizes)],
            return_inverse=True,
        )
        flat_indices = (
            np.repeat(np.arange(len(batch)), sizes) * len(bucket_ids) + columns
        )
        pooling = (
            np.bincount(flat_indices, minlength=len(batch) * len(bucket_ids))
            .reshape(len(batch), -1)
            .astype(np.float32)
        )
        pooling /= np.maximum(sizes, 1)[:, None]

        hidden = pooling @ model.embeddings[:, bucket_ids].T
        grad_logits = _softmax(hidden @ model.weights)
        grad_logits[np.arange(len(batch)), labels[batch]] -= 1
        grad_logits *= 1 - step / len(batches)
        model.embeddings[:, bucket_ids] -= (
            EMBEDDING_RATE * model.weights @ grad_logits.T @ pooling
        )
        model.weights[:] -= OUTPUT_RATE * hidden.T @ grad_logits


def _calibrate_temperature(
    model: LanguageIdentifier, texts: pa.StringArray, labels: np.ndarray
) -> LanguageIdentifier:
    """Grid-search the length-dependent temperature that maximises the likelihood of the held-out excerpts."""
    hidden, counts = _mean_pool_subwords(model.embeddings, texts)
    logits = hidden @ model.weights

    def log_likelihood(calibration: tuple[float, float]) -> float:
        return np.log(
            _calibrated_probabilities(logits, counts, calibration)[
                np.arange(len(labels)), labels
            ]
            + 1e-6
        ).sum()

    grid = product(2 ** np.arange(-1, 4.1, 0.25), np.arange(0, 0.81, 0.1))
    return replace(model, calibration=np.array(max(grid, key=log_likelihood)))


def _predict_language(model: LanguageIdentifier, text: Column) -> Column:
    languages = model.languages
    calibration = model.calibration
    # With few languages, it is cheaper to fuse the output layer into the embeddings than to pool every dimension.
    fuse_layers = len(languages) < DIMENSIONS
    embeddings = model.weights.T @ model.embeddings if fuse_layers else model.embeddings
    weights = np.eye(len(languages)) if fuse_layers else model.weights

    @arrow_udf("language string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = rebatch_by_size(
                [pa.record_batch({"text": texts})], "text", BLOCK_BYTES
            )
            pooled = [
                _mean_pool_subwords(embeddings, block["text"]) for block in blocks
            ]
            hidden, counts = map(np.concatenate, zip(*pooled, strict=True))
            probs = _calibrated_probabilities(hidden @ weights, counts, calibration)
            predictions = pa.array(languages[probs.argmax(axis=1)], pa.string())
            yield pa.StructArray.from_arrays(
                [predictions, pa.array(probs.max(axis=1))], ["language", "score"]
            )

    return predict_udf(text)
