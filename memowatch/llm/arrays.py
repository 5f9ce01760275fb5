"""Vectorised helpers for operators that process Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
BYTES_PER_ROW = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about ``block_bytes`` of ``column``. Values are never split.

    If ``column`` has an integer type, its values are used as the row sizes.
    """
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        offsets = segment_offsets(sizes.fill_null(0).to_numpy() + BYTES_PER_ROW)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of contiguous segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each contiguous segment. Empty segments sum to 0."""
    is_non_empty = lengths > 0
    non_empty_sums = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][is_non_empty]
    )
    sums = np.zeros(len(lengths), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more value, using the SplitMix64 constants."""
    mixed = (state + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + values.astype(
        np.uint64, copy=False
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed only once."""

    distinct: pa.StringArray
    sequence: np.ndarray
    """All words in order, as indices into ``distinct``."""
    lengths: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            segment_sums(is_word, tokens.value_lengths().to_numpy()),
        )
