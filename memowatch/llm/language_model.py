"""Score documents with a smoothed n-gram language model trained on the corpus itself.

Texts are lower-cased (A-Z only) and split on ASCII whitespace. Each ends with a boundary token, so an
empty or null text has one token. No n-grams are pruned. The model is a vocabulary table and a folder
of sharded tries that grows with the corpus: n-grams are shuffled to the shards, and neither is broadcast.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from memowatch.errors import MemowatchError
from memowatch.llm.arrays import positions_in_segments, segment_sums
from memowatch.llm.ngram_shards import (
    Layout,
    query_shards,
    build_shards,
    add_frequent_contexts,
)
from memowatch.llm.ngram_trie import DEQUANTIZATION_TABLE, Smoothing
from memowatch.llm.parcels import unpack_payloads
from memowatch.llm.tables import materialize, materialize_at
from memowatch.llm.token_blocks import (
    BOUNDARY_TOKEN_ID,
    dealt_evenly,
    encode,
    number_words,
    tokenise,
    unpack,
    windows,
)
from memowatch.session import max_broadcast_rows
from memowatch.sources.storage import Folder, Output

# Additive smoothing for the unigram distribution. All out-of-vocabulary words share one pseudo-count.
PSEUDO_COUNT = 0.1
FORMAT_VERSION = 2
CONTEXTS_PER_SHARD = 8
LOOKUP_TABLE_IDS = 2**17
SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class SizeConfig:
    """Partition sizing, which does not affect scores. Raise the first two if tasks have gigabytes of memory."""

    block_bytes: int = 16 * 2**20
    shard_tokens: int = 2**20
    waves: int = 4
    """Number of sequential scoring batches. More batches reduce the peak disk space needed for shuffles."""


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded counts by token id. Ids are ordered by count, so N tokens give at most sqrt(2N) runs."""

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, num_documents: int) -> "Unigrams":
        runs = (
            vocabulary.groupBy("count")
            .agg(F.max("word_id").alias("last_id"))
            .toArrow()
            .sort_by("last_id")
        )
        first_ids = np.concatenate(
            [[BOUNDARY_TOKEN_ID, BOUNDARY_TOKEN_ID + 1], runs["last_id"].to_numpy() + 1]
        )
        return cls(
            first_ids, np.concatenate([[num_documents], runs["count"].to_numpy(), [0]])
        )

    @property
    def unknown(self) -> int:
        """The token id shared by all out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of_tokens(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's count, using a lookup table for frequent ids and binary search for the rest."""
        run_bounds = np.append(
            np.minimum(self.first_ids, LOOKUP_TABLE_IDS), LOOKUP_TABLE_IDS
        )
        counts = np.repeat(self.counts, np.diff(run_bounds)).take(tokens, mode="clip")
        rare_indices = np.flatnonzero(tokens >= LOOKUP_TABLE_IDS)
        counts[rare_indices] = self.counts[
            np.searchsorted(self.first_ids, tokens[rare_indices], side="right") - 1
        ]
        return counts

    def above(self, threshold: int) -> np.ndarray:
        """Return the ids of tokens that occur more than ``threshold`` times."""
        candidate_ids = np.arange(
            self.first_ids[1 + np.count_nonzero(self.counts[1:] > threshold)]
        )
        return candidate_ids[self.of_tokens(candidate_ids) > threshold]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        vocab_size = self.unknown if self.total else 0
        return (counts + PSEUDO_COUNT) / (self.total + PSEUDO_COUNT * (vocab_size + 1))


DEFAULT_SMOOTHING = Smoothing()
DEFAULT_SIZES = SizeConfig()


class NgramModel:
    """An n-gram model loaded from the ``output`` written by :func:`fit_and_score`."""

    def __init__(self, output: Output):
        metadata = output.details()
        folder = output.current()
        if metadata.get("format") != FORMAT_VERSION:
            raise MemowatchError(
                f"the tries in {folder} have an older format; fit the model again"
            )

        def load_arrays(name: str) -> dict[str, np.ndarray]:
            return {
                field: np.array(values, np.int64)
                for field, values in metadata[name].items()
            }

        self.order = metadata["order"]
        self.smoothing = Smoothing(**metadata["smoothing"])
        self.unigrams = Unigrams(**load_arrays("unigrams"))
        self.layout = Layout(**load_arrays("layout"))
        self.vocabulary = output.spark.read.parquet(f"{folder}/vocabulary")
        self.tries = Folder(output.spark, f"{folder}/tries").uri

    def score(
        self, documents: DataFrame, sizes: SizeConfig = DEFAULT_SIZES
    ) -> DataFrame:
        """Score arbitrary documents. See :func:`fit_and_score` for the output columns."""
        blocks = tokenise(documents, lit(False), sizes.block_bytes)
        return self.score_blocks(
            encode(blocks, self.vocabulary, self.unigrams.unknown), sizes.waves
        )

    def score_blocks(self, blocks: DataFrame, num_waves: int) -> DataFrame:
        score_block = partial(
            _scores,
            order=self.order,
            unigrams=self.unigrams,
            layout=self.layout,
            rule=self.smoothing,
        )
        num_blocks, scores = max(blocks.count(), 1), []
        num_waves = min(num_waves, num_blocks)
        group_evenly = partial(dealt_evenly, groups=math.ceil(num_blocks / num_waves))
        for wave in range(num_waves):
            wave_blocks = blocks.where(col("block") % num_waves == wave)
            responses = query_shards(wave_blocks, self.layout, self.order, self.tries)
            cogrouped = group_evenly(wave_blocks, f"block DIV {num_waves}").cogroup(
                group_evenly(responses, f"asker DIV {num_waves}")
            )
            scores.append(
                materialize(
                    cogrouped.applyInArrow(
                        lambda block, codes: score_block(block, codes), SCORES_SCHEMA
                    ),
                    "scores",
                )
            )
        return reduce(DataFrame.union, scores).withColumn(
            "perplexity", expr("pow(10, -score / n_tokens)")
        )


def fit_and_score(
    documents: DataFrame,
    train_filter: Column,
    output: Output,
    *,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    sizes: SizeConfig = DEFAULT_SIZES,
) -> DataFrame:
    """Train on the rows matching ``train_filter``, save the model to ``output``, and score every row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10 probability
    under the smoothed unigram distribution. ``n_known`` counts how many of its ``n_tokens`` occur among
    the ``train_tokens``. If the training set is empty, all tokens are unknown and both scores are 0.

    Raw scores mostly reflect text length. To compare texts use ``perplexity``, the inverse probability
    per token: it is high for junk, and low for text that is duplicated in the training set.
    """
    if order < 2:
        raise MemowatchError("an n-gram model needs an order of at least 2")
    blocks = tokenise(documents, train_filter, sizes.block_bytes)
    num_train_docs = (
        blocks.selectExpr("sum(size(array_remove(learn, false)))").first()[0] or 0
    )
    metadata = {
        "format": FORMAT_VERSION,
        "order": order,
        "smoothing": asdict(smoothing),
        "unigrams": {},
        "layout": {},
    }
    with output.new_edition(**metadata) as folder:
        vocabulary = materialize_at(number_words(blocks), f"{folder}/vocabulary")
        unigrams = Unigrams.of(vocabulary, num_train_docs)
        blocks = encode(blocks, vocabulary, unigrams.unknown)
        layout = _plan_layout(blocks, unigrams, order, sizes.shard_tokens)
        layout = build_shards(
            blocks,
            layout,
            order,
            smoothing,
            Folder(output.spark, f"{folder}/tries").uri,
        )
        for name, component in (("unigrams", unigrams), ("layout", layout)):
            metadata[name] |= {
                field: np.asarray(values).tolist()
                for field, values in asdict(component).items()
            }
    return NgramModel(output).score_blocks(blocks, sizes.waves)


def _plan_layout(
    blocks: DataFrame, unigrams: Unigrams, order: int, shard_tokens: int
) -> Layout:
    """Plan the shard layout by finding the frequent contexts that would cause skew.

    Each occurs more than ``threshold`` times, which bounds the number of them per context length.
    """
    threshold = max(
        shard_tokens // CONTEXTS_PER_SHARD,
        unigrams.total // max_broadcast_rows(blocks.sparkSession),
    )
    frequent_ids = unigrams.above(threshold)
    layout = Layout.of_words(
        max(math.ceil(unigrams.total / shard_tokens), 1),
        frequent_ids,
        unigrams.of_tokens(frequent_ids),
    )
    for length in range(2, order if len(frequent_ids) else 0):
        layout = add_frequent_contexts(
            layout, blocks, length, threshold, int(frequent_ids[-1])
        )
    return layout


def _scores(
    block: pa.Table,
    answers: pa.Table,
    order: int,
    unigrams: Unigrams,
    layout: Layout,
    rule: Smoothing,
) -> pa.Table:
    """Score a block: restore the shard responses to token order, then interpolate from short contexts to long."""
    ngrams = windows(unpack(block["tokens"][0].as_py())[0], order)
    hashes, entries = layout.locate(ngrams)
    codes = np.empty((2 * order - 2, len(hashes)), np.uint8)
    codes[:, layout.deal(hashes).places] = unpack_payloads(
        answers.sort_by("shard"), len(codes)
    ).astype(np.uint8)
    layout.complete(codes, entries, rule)

    doc_lengths = np.diff(
        np.flatnonzero(ngrams[0] == BOUNDARY_TOKEN_ID), append=len(hashes)
    )
    counts = unigrams.of_tokens(ngrams[1])
    positions = positions_in_segments(doc_lengths)
    probs = unigram_probs = unigrams.probabilities(counts)
    for offset in range(order - 1):
        backoffs, discounted_probs = DEQUANTIZATION_TABLE[
            np.roll(codes[2 * offset : 2 * offset + 2], offset, axis=1)
        ]
        probs = np.where(
            positions >= offset, discounted_probs + backoffs * probs, probs
        )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": doc_lengths,
            "n_known": segment_sums(counts > 0, doc_lengths),
            "train_tokens": np.full(len(doc_lengths), unigrams.total),
            "base_score": segment_sums(np.log10(unigram_probs), doc_lengths),
            "score": segment_sums(np.log10(probs), doc_lengths),
        }
    )
