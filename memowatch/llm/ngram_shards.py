"""Partitioning of a corpus's n-grams into trie shards, and the Spark steps that build and query them.

An n-gram is partitioned by its first word, which co-locates each context with its successors. A
*frequent* context, one too large for a shard, is split by adding the next word to the partition key.
Frequent contexts are counted up front, and their probabilities come from a separate frequent-context table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from memowatch.llm.arrays import chain_hash, rebatch_by_size
from memowatch.llm.ngram_trie import (
    Smoothing,
    Trie,
    find_node_starts,
    count_ngrams,
    unseen,
    write_trie,
)
from memowatch.llm.parcels import PAYLOAD_SCHEMA, unpack_payloads, pack_payloads
from memowatch.llm.tables import materialize
from memowatch.llm.token_blocks import BOUNDARY_TOKEN_ID, dealt_evenly, unpack, windows

COUNT_BATCH_BYTES = 48 * 2**20
LOOKUP_BATCH_BYTES = 4 * 2**20
NGRAMS_IN_CACHE = 2**16
# A shard is hot for a block once it receives this many times an even share of the block's lookups.
HOT_SHARD_FACTOR = 3


class ShardAssignment(NamedTuple):
    """The target ``shards`` in ascending order, their n-gram counts, and the n-gram indices (``places``) by shard."""

    shards: np.ndarray
    lengths: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Layout:
    """The number of ``shards``, and the frequent-context table as arrays with one entry per context."""

    shards: int
    keys: np.ndarray
    counts: np.ndarray
    parents: np.ndarray
    """The entry index of the context without its last word; -1 for a single word."""
    successors: np.ndarray | None = None
    empty_shards: np.ndarray | None = None

    @classmethod
    def of_words(
        cls, num_shards: int, word_ids: np.ndarray, counts: np.ndarray
    ) -> "Layout":
        keys = chain_hash(np.zeros(len(word_ids), np.uint64), word_ids)
        return cls(num_shards, keys.view(np.int64), counts, np.full(len(keys), -1))

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each n-gram's shortest infrequent prefix, and each prefix's table entry, or -1."""
        hashes = np.empty(ngrams.shape[1], np.uint64)
        entries = np.full(ngrams.shape, -1, np.int32)
        for start in range(0, len(hashes), NGRAMS_IN_CACHE):
            chunk = slice(start, start + NGRAMS_IN_CACHE)
            self._locate_into(hashes[chunk], entries[:, chunk], ngrams[:, chunk])
        return hashes, entries

    def deal(self, hashes: np.ndarray) -> ShardAssignment:
        shard_ids = (hashes % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        sort_order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[sort_order]
        starts = np.flatnonzero(np.append(True, shard_ids[1:] != shard_ids[:-1]))
        return ShardAssignment(
            shard_ids[starts].astype(np.int64),
            np.diff(starts, append=len(sort_order)),
            sort_order,
        )

    def complete(
        self, codes: np.ndarray, entries: np.ndarray, smoothing: Smoothing
    ) -> None:
        """Fill in the codes of frequent contexts, whose statistics span several shards."""
        for level, level_entries in enumerate(entries[:-1]):
            hits = np.flatnonzero(level_entries >= 0)
            codes[2 * level, hits] = smoothing.backoffs(self.counts, self.successors)[
                level_entries[hits]
            ]
            if level > 0:
                codes[2 * level - 1, hits] = smoothing.shares(
                    self.counts, self.counts[self.parents]
                )[level_entries[hits]]

    def _locate_into(
        self, hashes: np.ndarray, entries: np.ndarray, ngrams: np.ndarray
    ) -> None:
        hashes[:] = chain_hash(np.zeros(1, np.uint64), ngrams[0])
        candidates = np.flatnonzero(self._sieve.take(hashes.astype(np.uint16)))
        for level, words in enumerate(ngrams):
            if level > 0:
                hashes[candidates] = chain_hash(hashes[candidates], words[candidates])
            entries[level][candidates] = matches = self._entries.get_indexer(
                hashes[candidates].view(np.int64)
            )
            candidates = candidates[matches >= 0]

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the low 16 bits of the frequent-context hashes, which lets most words skip the lookup."""
        return np.bincount(self.keys.astype(np.uint16), minlength=2**16) > 0

    @cached_property
    def _entries(self) -> pd.Index:
        return pd.Index(self.keys)


def add_frequent_contexts(
    layout: Layout, blocks: DataFrame, length: int, threshold: int, max_word_id: int
) -> Layout:
    """Add the contexts of ``length`` words that occur over ``threshold`` times, using ids up to ``max_word_id``."""

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _iter_training_ngrams(batches, length):
            hashes, entries = layout.locate(
                ngrams[:, (ngrams <= max_word_id).all(axis=0)]
            )
            is_candidate = entries[-2] >= 0
            keys, first_indices, counts = np.unique(
                hashes[is_candidate], return_index=True, return_counts=True
            )
            parents = entries[-2, is_candidate][first_indices]
            yield pa.record_batch(
                {"key": keys.view(np.int64), "parent": parents, "count": counts}
            )

    grouped = blocks.mapInArrow(
        count_contexts, "key bigint, parent int, count bigint"
    ).groupBy("key", "parent")
    frequent = (
        grouped.agg(F.sum("count").alias("count"))
        .where(f"count > {threshold}")
        .toArrow()
    )
    return Layout(
        layout.shards,
        np.append(layout.keys, frequent["key"]),
        np.append(layout.counts, frequent["count"]),
        np.append(layout.parents, frequent["parent"]),
    )


def build_shards(
    blocks: DataFrame, layout: Layout, order: int, smoothing: Smoothing, folder: str
) -> Layout:
    """Count the n-grams in each block, aggregate them by shard, and write the tries. Return the final layout."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in _iter_training_ngrams(batches, order):
            ngrams, counts = count_ngrams(ngrams, np.ones(ngrams.shape[1], np.int8))
            yield _pack_by_shard(
                np.vstack([ngrams, counts.astype(ngrams.dtype)]),
                layout.deal(layout.locate(ngrams)[0]),
            )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams = np.zeros((order, 0), np.int32)
        counts = np.zeros(0, np.int64)
        for batch in rebatch_by_size(batches, "bytes", COUNT_BATCH_BYTES):
            incoming = unpack_payloads(batch, order + 1)
            ngrams, counts = count_ngrams(
                np.hstack([ngrams, incoming[:-1]]), np.append(counts, incoming[-1])
            )
        entries, successors = _write_shard(
            _shard_path(folder, key[0].as_py()), ngrams, counts, layout, smoothing
        )
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "entries": [entries],
                "successors": [successors],
            }
        )

    grouped = dealt_evenly(
        blocks.mapInArrow(emit_counts, f"shard bigint, {PAYLOAD_SCHEMA}"),
        "shard",
        layout.shards,
    )
    stats = materialize(
        grouped.applyInArrow(
            build_shard, "shard bigint, entries array<int>, successors array<bigint>"
        ),
        "tries",
    )
    totals = (
        stats.selectExpr("inline(arrays_zip(entries, successors))")
        .groupBy("entries")
        .sum("successors")
        .toArrow()
    )
    successors = np.bincount(
        layout.parents[layout.parents >= 0], minlength=len(layout.keys)
    )
    successors[totals[0].to_numpy()] += totals[1].to_numpy()
    empty_shards = np.setdiff1d(
        np.arange(layout.shards), stats.select("shard").toArrow()["shard"]
    )
    return replace(layout, successors=successors, empty_shards=empty_shards)


def query_shards(
    blocks: DataFrame, layout: Layout, order: int, folder: str
) -> DataFrame:
    """Return one payload per block (``asker``) and ``shard``, with the codes of the block's n-grams in that shard.

    Any task can open a shard, so lookups for a shard skewed by a repeated n-gram are salted (``lane``) across tasks.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, tokens in zip(
                batch["block"].to_pylist(), batch["tokens"], strict=True
            ):
                ngrams = windows(unpack(tokens.as_py())[0], order)
                assignment = layout.deal(layout.locate(ngrams)[0])
                salt_buckets = (
                    assignment.lengths
                    * len(assignment.shards)
                    // (HOT_SHARD_FACTOR * ngrams.shape[1])
                    + 1
                )
                payloads = _pack_by_shard(ngrams, assignment).append_column(
                    "lanes", pa.array(salt_buckets)
                )
                yield payloads.append_column(
                    "asker", pa.repeat(block_id, len(payloads))
                )

    def query_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        look_up = (
            unseen
            if shard in layout.empty_shards
            else Trie(_shard_path(folder, shard)).look_up
        )
        for batch in rebatch_by_size(batches, "bytes", LOOKUP_BATCH_BYTES):
            codes = pack_payloads(
                look_up(unpack_payloads(batch, order)), batch["length"].to_numpy()
            )
            yield pa.record_batch(
                {"asker": batch["asker"], "shard": batch["shard"], **codes}
            )

    requests = blocks.select("block", "tokens").mapInArrow(
        emit_requests, f"shard long, {PAYLOAD_SCHEMA}, lanes long, asker long"
    )
    requests = requests.withColumn("lane", pmod(xxhash64("asker"), col("lanes"))).drop(
        "lanes"
    )
    return requests.groupBy("shard", "lane").applyInArrow(
        query_shard, f"asker bigint, shard bigint, {PAYLOAD_SCHEMA}"
    )


def _iter_training_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed, train_mask in zip(batch["tokens"], batch["learn"], strict=True):
            tokens = unpack(packed.as_py())[0]
            tokens = tokens[
                np.array(train_mask.as_py())[np.cumsum(tokens == BOUNDARY_TOKEN_ID) - 1]
            ]
            if len(tokens):
                yield windows(tokens, order)


def _pack_by_shard(matrix: np.ndarray, assignment: ShardAssignment) -> pa.RecordBatch:
    by_shard = np.ascontiguousarray(matrix.T).take(assignment.places, axis=0).T
    return pa.record_batch(
        {"shard": assignment.shards, **pack_payloads(by_shard, assignment.lengths)}
    )


def _write_shard(
    uri: str,
    ngrams: np.ndarray,
    counts: np.ndarray,
    layout: Layout,
    smoothing: Smoothing,
) -> tuple[np.ndarray, np.ndarray]:
    """Write one trie. Return the frequent-context entries with infrequent successors here, and how many each has."""
    node_starts, (_, entries) = find_node_starts(ngrams), layout.locate(ngrams)
    node_counts, parents = [], []
    for level, level_starts in enumerate(node_starts):
        is_frequent = entries[level, level_starts] >= 0
        node_counts.append(np.add.reduceat(counts, level_starts))
        node_counts[-1][is_frequent] = layout.counts[
            entries[level, level_starts[is_frequent]]
        ]
        if level > 0:
            parents.append(entries[level - 1, level_starts[~is_frequent]])
    write_trie(uri, ngrams, node_starts, node_counts, smoothing)
    parents = np.concatenate(parents)
    return np.unique(parents[parents >= 0], return_counts=True)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08}.arrow"
