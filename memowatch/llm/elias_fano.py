"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from memowatch.llm.arrays import segment_offsets

# A value's low bits must fit in a single unaligned 8-byte read.
MAX_LOW_BITS = 56
WORD_BITS = 64
ONES_PER_SAMPLE = 32
# For each byte value, the positions of its set bits, followed by those of its unset bits.
SELECT_IN_BYTE_TABLE = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable")
    .astype(np.uint8)
    .ravel()
)


class SelectIndex:
    """Select index that finds the n-th one (or, with ``zeros``, the n-th zero) of a bit vector without unpacking it.

    Stores a cumulative popcount per 64-bit word and the word index of every 32nd one, for an overhead of
    about one bit per indexed bit.
    """

    def __init__(self, words: np.ndarray, zeros: bool = False):
        self.words, self.zeros = words, zeros
        prefix_counts = segment_offsets(np.bitwise_count(~words if zeros else words))
        self.total = int(prefix_counts[-1])
        self.before = prefix_counts.astype(np.min_scalar_type(self.total))
        samples = (
            np.searchsorted(
                prefix_counts, np.arange(0, self.total, ONES_PER_SAMPLE), side="right"
            )
            - 1
        )
        self.samples = samples.astype(np.min_scalar_type(len(words)))

    @property
    def nbytes(self) -> int:
        return self.before.nbytes + self.samples.nbytes

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = self._words_holding(ranks)
        local_ranks = (ranks - self.before[word_indices].astype(np.int64)).astype(
            np.uint8
        )
        words = self.words[word_indices]
        words = ~words if self.zeros else words
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_counts = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = local_ranks >= lower_counts
            shifts = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            words = (words >> shifts).astype(half_dtype)
            local_ranks = local_ranks - in_upper_half * lower_counts
            bit_offsets = bit_offsets + shifts
        return word_indices * WORD_BITS + (
            bit_offsets
            + SELECT_IN_BYTE_TABLE.take(words.astype(np.uint16) << 3 | local_ranks)
        )

    def _words_holding(self, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the word that contains each rank.

        Checks the sampled word and the next one, then falls back to binary search to bound the cost of long gaps.
        """
        word_indices = self.samples[ranks // ONES_PER_SAMPLE].astype(np.int64)
        end_ranks = self.before[1:]
        word_indices += end_ranks[word_indices] <= ranks
        unresolved = np.flatnonzero(end_ranks[word_indices] <= ranks)
        word_indices[unresolved] = np.searchsorted(
            end_ranks, ranks[unresolved].astype(end_ranks.dtype), side="right"
        )
        return word_indices


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence stored in about 2 + log2(largest value / length) bits per value.

    The low bits of each value are bit-packed, and the remaining high bits are unary-coded:
    a one for each value, and a zero to terminate each *bucket* of values with the same high bits.
    """

    length: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, "<i8")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = min(max(mean_gap.bit_length() - 1, 0), MAX_LOW_BITS)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        one_positions = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(
            ((one_positions.max(initial=0) + 1) // WORD_BITS + 1) * WORD_BITS, bool
        )
        highs[one_positions] = True
        parts = [
            np.packbits(highs, bitorder="little"),
            np.packbits(lows, bitorder="little"),
            bytes(8),
        ]
        return b"".join(
            [np.array([len(values), low_bits, len(highs) // WORD_BITS], "<i8"), *parts]
        )

    @classmethod
    def view(cls, encoded: memoryview | bytes) -> "EliasFano":
        """Return a zero-copy view of the sequence in ``encoded``."""
        header = np.frombuffer(encoded, "<i8", 3)
        length, low_bits, num_words = header.tolist()
        highs = np.frombuffer(encoded, "<u8", num_words, offset=header.nbytes)
        low_bytes = (length * low_bits + 7) // 8
        lows = np.ndarray(
            low_bytes + 1,
            "<i8",
            encoded,
            offset=header.nbytes + highs.nbytes,
            strides=1,
        )
        return cls(length, low_bits, lows, highs)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return ((self._ones[indices] - indices) << self.low_bits) | self._low_parts(
            indices
        )

    def successors(
        self, targets: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> np.ndarray:
        """For each target, return the first index in its range with a value >= the target, or the range's end if none.

        The high bits locate the bucket directly, and its overlap with the range is binary-searched on the low bits.
        Searches are sorted by step count, so the active ones always form a contiguous slice.
        """
        buckets = np.minimum(targets >> self.low_bits, self._zeros.total)
        indices = (self._bucket_ends(np.maximum(buckets - 1, 0)) * (buckets > 0)).clip(
            starts, ends
        )
        widths = (
            self._bucket_ends(np.minimum(buckets, self._zeros.total - 1)).clip(
                starts, ends
            )
            - indices
        )
        step_counts = np.frexp(widths)[1].astype(np.uint8)
        order = np.argsort(step_counts, kind="stable")
        cursors = indices[order]
        widths = widths[order]
        target_lows = targets[order] & ((1 << self.low_bits) - 1)
        for num_finished in np.cumsum(np.bincount(step_counts))[:-1]:
            active = slice(num_finished, None)
            half = widths[num_finished:] >> 1
            cursors[active] += (
                self._low_parts(cursors[active] + half) < target_lows[active]
            ) * (widths[active] - half)
            widths[active] = half
        indices[order] = cursors
        return indices

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.low_bits
        return (self.lows[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.low_bits) - 1
        )

    def _bucket_ends(self, buckets: np.ndarray) -> np.ndarray:
        return self._zeros[buckets] - buckets

    @cached_property
    def _ones(self) -> SelectIndex:
        return SelectIndex(self.highs)

    @cached_property
    def _zeros(self) -> SelectIndex:
        return SelectIndex(self.highs, zeros=True)
