"""Word shingle sets of texts, with MinHash signatures and exact Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from memowatch.llm.arrays import (
    Words,
    chain_hash,
    segment_offsets,
    positions_in_segments,
)

NUM_MINHASHES = 128
SHINGLES_PER_PRODUCT = 1024
# Preferred amount of text to shingle at a time, so that its hashes fit in the CPU cache.
BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of several texts, stored as concatenated sets of sorted 64-bit hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> "ShingleSets":
        """Shingle the lowercased words. A text with fewer than ``width`` words, even none, yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        lengths = np.maximum(words.lengths, width)
        positions = positions_in_segments(lengths)
        padded = np.zeros(len(positions), np.uint64)
        padded[positions < np.repeat(words.lengths, lengths)] = word_hashes[
            words.sequence
        ]

        num_windows = len(padded) - width + 1
        shingles = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            shingles = chain_hash(shingles, padded[offset : offset + num_windows])
        sets = [
            _sorted_unique(shingles[start : end - width + 1])
            for start, end in pairwise(segment_offsets(lengths).tolist())
        ]
        return cls(
            np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:end]
            for start, end in pairwise(segment_offsets(self.sizes))
        )

    def split(self, lengths: np.ndarray) -> list["ShingleSets"]:
        """Split into consecutive groups of ``lengths`` sets."""
        offsets = segment_offsets(self.sizes)
        return [
            ShingleSets(
                self.hashes[offsets[start] : offsets[end]], self.sizes[start:end]
            )
            for start, end in pairwise(segment_offsets(lengths))
        ]

    def fingerprints(self) -> list[bytes]:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        return [xxhash.xxh3_128_digest(shingles) for shingles in self]

    def minhashes(self, seed: int) -> np.ndarray:
        """Return one signature row per set. Two rows match in a column with probability equal to Jaccard similarity."""
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=NUM_MINHASHES, dtype=np.uint32
            )
            | 1
        )
        hashes32 = self.hashes.astype(np.uint32)
        starts = segment_offsets(self.sizes)[:-1]
        return np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )

    def similar(self, threshold: float) -> np.ndarray:
        """Return a boolean matrix of the pairs of different sets with exact Jaccard similarity >= ``threshold``.

        Intersection sizes are products of binary incidence matrices, computed for one chunk of shared shingles
        at a time and only over the sets that contain any of them.
        """
        shingle_ids = pd.factorize(self.hashes)[0]
        is_shared = np.bincount(shingle_ids) > 1
        order = np.flatnonzero(is_shared[shingle_ids])
        order = order[np.argsort(shingle_ids[order])]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[order]]
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]

        intersections = np.zeros((len(self.sizes),) * 2, np.int32)
        bounds = np.searchsorted(
            columns,
            np.arange(0, is_shared.sum() + SHINGLES_PER_PRODUCT, SHINGLES_PER_PRODUCT),
        )
        for start, end in pairwise(bounds):
            chunk_sets, rows = np.unique(set_ids[start:end], return_inverse=True)
            incidence = np.zeros((len(chunk_sets), SHINGLES_PER_PRODUCT), np.float32)
            incidence[rows, columns[start:end] % SHINGLES_PER_PRODUCT] = 1
            intersections[np.ix_(chunk_sets, chunk_sets)] += (
                incidence @ incidence.T
            ).astype(np.int32)
        np.fill_diagonal(intersections, 0)
        sizes = self.sizes.astype(np.int32)
        return intersections / (sizes[:, None] + sizes - intersections) >= threshold


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
