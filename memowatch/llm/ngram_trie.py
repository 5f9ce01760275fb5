"""One shard of an n-gram model: an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017) in a memory-mapped file.

Level k stores the sorted, distinct prefixes of k + 1 words in four sections:

- ``words``: each node's word id, offset by the last value of the previous sibling group, so that the
  whole level is increasing and a word is searched for relative to its context;
- ``pointers``: the offset of each node's children in the next level;
- ``shares`` (discounted probabilities) and ``backoffs`` (backoff weights): one quantized byte each, where
  P(word | context) = share(n-gram) + backoff(context) * P(word | context without its first word).

N-grams are arrays of word ids with one row per position.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from memowatch.llm import files
from memowatch.llm.arrays import segment_offsets
from memowatch.llm.elias_fano import EliasFano

# Maps one-byte codes to probabilities, from 1 down to 0. The steps are finest near 1, and the
# same in every shard, so scores do not depend on how the model is sharded.
QUANTIZATION_STEPS = 64
DEQUANTIZATION_TABLE = np.append(
    10.0 ** -((np.arange(255) / QUANTIZATION_STEPS) ** 2), 0.0
)
ONE, ZERO = 0, 255


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting, with a prior ``strength`` so that rare contexts back off to shorter ones."""

    discount: float = 0.9
    strength: float = 5.0

    def shares(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        return _quantize((counts - self.discount) / (context_counts + self.strength))

    def backoffs(self, counts: np.ndarray, successor_counts: np.ndarray) -> np.ndarray:
        return _quantize(
            (self.strength + self.discount * successor_counts)
            / (counts + self.strength)
        )


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    clipped = probabilities.clip(DEQUANTIZATION_TABLE[ZERO - 1], 1.0)
    return np.rint(np.sqrt(-np.log10(clipped)) * QUANTIZATION_STEPS).astype(np.uint8)


def count_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams of a non-empty array and their summed counts.

    Each n-gram is bit-packed into one integer, which is several times faster to sort than multi-column
    rows. When a key would overflow, the prefixes packed so far are replaced by their ranks.
    """
    keys, first_words = pd.factorize(ngrams[0], sort=True)
    packing_steps = []
    for words in ngrams[1:]:
        bits = int(words.max()).bit_length()
        prefixes = None
        if int(keys.max()).bit_length() + bits > 63:
            prefixes, keys = np.unique(keys, return_inverse=True)
        keys <<= bits
        keys |= words
        packing_steps.append((bits, prefixes))

    unique_keys, totals = np.unique(keys, return_counts=True)
    weighted = np.flatnonzero(counts != 1)
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[weighted]),
        counts[weighted].astype(np.int64) - 1,
    )

    unpacked = np.empty((len(ngrams), len(unique_keys)), ngrams.dtype)
    for level, (bits, prefixes) in reversed(list(enumerate(packing_steps, 1))):
        unpacked[level] = unique_keys & ((1 << bits) - 1)
        unique_keys = (
            unique_keys >> bits if prefixes is None else prefixes[unique_keys >> bits]
        )
    unpacked[0] = first_words[unique_keys]
    return unpacked, totals


def find_node_starts(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the index of the first n-gram under each node, per level. ``ngrams`` must be sorted and distinct."""
    changed = np.ones(ngrams.shape, bool)
    changed[:, 1:] = ngrams[:, 1:] != ngrams[:, :-1]
    return [
        np.flatnonzero(changed[: level + 1].any(axis=0)) for level in range(len(ngrams))
    ]


def write_trie(
    uri: str,
    ngrams: np.ndarray,
    node_starts: list[np.ndarray],
    node_counts: list[np.ndarray],
    smoothing: Smoothing,
) -> None:
    """Write the trie with the given ``node_counts`` as an Arrow file with one row per level."""
    levels = []
    pointers = np.array([0, len(node_starts[0])])
    shares = b""
    for level, level_starts in enumerate(node_starts):
        words = ngrams[level, level_starts].astype(np.int64) + 1
        words += np.repeat(
            segment_offsets(words[pointers[1:] - 1])[:-1], np.diff(pointers)
        )
        levels.append(
            {
                "words": EliasFano.encode(words),
                "shares": shares,
                "pointers": None,
                "backoffs": None,
            }
        )
        if level + 1 < len(node_starts):
            pointers = np.append(
                np.searchsorted(node_starts[level + 1], level_starts),
                len(node_starts[level + 1]),
            )
            num_children = np.diff(pointers)
            shares = smoothing.shares(
                node_counts[level + 1], np.repeat(node_counts[level], num_children)
            ).tobytes()
            levels[-1]["pointers"] = EliasFano.encode(pointers)
            levels[-1]["backoffs"] = smoothing.backoffs(
                node_counts[level], num_children
            ).tobytes()
    schema = pa.schema(dict.fromkeys(levels[0], pa.large_binary()))
    with files.created(uri) as stream, pa.ipc.new_file(stream, schema) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(levels, schema))


class Trie:
    """A reader for a stored shard. Its levels are zero-copy views of the file."""

    def __init__(self, uri: str):
        levels = pa.ipc.open_file(files.read_buffer(uri)).get_batch(0)

        def read_sections(name: str) -> list[memoryview]:
            return [
                memoryview(value.as_buffer())
                for value in levels[name]
                if value.is_valid
            ]

        self.words = [EliasFano.view(section) for section in read_sections("words")]
        self.pointers = [
            EliasFano.view(section) for section in read_sections("pointers")
        ]
        self.shares = [
            np.frombuffer(section, np.uint8) for section in read_sections("shares")
        ]
        self.backoffs = [
            np.frombuffer(section, np.uint8) for section in read_sections("backoffs")
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes on each n-gram's path, laid out as in :func:`unseen`. Shared prefixes are searched once."""
        codes = unseen(ngrams)
        active = np.arange(ngrams.shape[1])
        contexts = np.zeros_like(active)
        starts, ends, bases = np.array([[0], [self.words[0].length], [0]])
        for level, words in enumerate(self.words):
            radix = int(ngrams[level].max()) + 1
            prefix_ids, unique_keys = pd.factorize(
                contexts * radix + ngrams[level][active]
            )
            parents, word_ids = np.divmod(unique_keys, radix)
            targets = bases[parents] + word_ids + 1
            ends = ends[parents]
            nodes = np.minimum(
                words.successors(targets, starts[parents], ends), ends - 1
            )
            exists = words[nodes] == targets
            hits = np.flatnonzero(exists[prefix_ids])
            active = active[hits]
            contexts = (np.cumsum(exists) - 1)[prefix_ids[hits]]
            nodes = nodes[exists]
            if level > 0:
                codes[2 * level - 1][active] = self.shares[level][nodes][contexts]
            if level < len(self.pointers):
                codes[2 * level][active] = self.backoffs[level][nodes][contexts]
                starts = self.pointers[level][nodes]
                ends = self.pointers[level][nodes + 1]
                bases = self.words[level + 1][np.maximum(starts - 1, 0)] * (starts > 0)
        return codes


def unseen(ngrams: np.ndarray) -> np.ndarray:
    """Return the codes for unseen n-grams, with two rows per context length: its backoff and the next word's share."""
    return np.tile(
        np.array([[ONE], [ZERO]], np.uint8), (len(ngrams) - 1, ngrams.shape[1])
    )
