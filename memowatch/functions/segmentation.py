"""Word segmentation of unspaced text, applied to Arrow batches.

Uses dynamic programming over unigram or bigram costs (Norvig, "Natural Language Corpus Data", 2009).
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Tokens up to this length are assumed to be single words and are not segmented.
MAX_UNSPLIT_TOKEN_LENGTH = 5
TOKEN_CACHE_SIZE = 200_000
LETTER_RUN_PATTERN = re.compile("[A-Za-z]+")
TEXT_START, UNKNOWN_WORD = "", "?"
# Per-letter cost of an out-of-vocabulary word: the entropy of English letters, in nats.
LETTER_COST = 2.9


def segment_by_unigrams(
    run: str, costs: Mapping[str, int], max_word_length: int
) -> str:
    """Return the minimum-cost segmentation of ``run`` as space-separated words.

    Ties favour a shorter final word. If no segmentation exists, ``run`` is returned unchanged.
    """
    lowercased = run.lower()
    best_costs = [0] + [math.inf] * len(run)
    backpointers = [0] * (len(run) + 1)
    for start in range(len(run)):
        if best_costs[start] == math.inf:
            continue
        for end in range(start + 1, min(start + max_word_length, len(run)) + 1):
            cost = costs.get(lowercased[start:end])
            if cost is not None and best_costs[start] + cost <= best_costs[end]:
                best_costs[end], backpointers[end] = best_costs[start] + cost, start

    segments, end = [], len(run)
    while end:
        segments.append(run[backpointers[end] : end])
        end = backpointers[end]
    return " ".join(reversed(segments))


def make_token_splitter(costs: Mapping[str, int]) -> Callable[[str], str]:
    """Return an LRU-cached function that segments every letter run in a long token."""
    max_word_length = max(map(len, costs), default=0)

    @lru_cache(TOKEN_CACHE_SIZE)
    def split_token(token: str) -> str:
        if len(token) <= MAX_UNSPLIT_TOKEN_LENGTH:
            return token
        return LETTER_RUN_PATTERN.sub(
            lambda match: segment_by_unigrams(match[0], costs, max_word_length), token
        )

    return split_token


def split_tokens(texts: pa.Array, splitter: Callable[[str], str]) -> pa.Array:
    """Apply ``splitter`` to the space-separated tokens of ``texts``, calling it once per distinct token."""
    tokens = pc.split_pattern(texts.cast(pa.string()), " ")
    encoded = tokens.flatten().dictionary_encode()
    segmented = pa.array(map(splitter, encoded.dictionary.to_pylist()), pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(tokens.offsets, segmented.take(encoded.indices)), " "
    )


class _ViterbiPath(NamedTuple):
    """The minimum-cost path that ends with a given word at a given position in a letter run."""

    cost: float
    word_start: int
    previous: str
    backoff: float


def segment_by_bigrams(
    run: str,
    candidates: Iterable[tuple[int, str, float, float]],
    bigram_costs: Mapping[tuple[str, str], float],
    start_backoff: float,
    unknown_cost: float,
) -> str:
    """Return the minimum-cost segmentation of ``run`` under a bigram model, as space-separated words.

    ``candidates`` lists the dictionary words in ``run`` as (start, word, cost, backoff). An unseen bigram costs
    the previous word's backoff plus the current word's unigram cost. Any substring may also be treated as an
    out-of-vocabulary word, at ``unknown_cost`` plus a per-letter cost. Time is linear in the length of ``run``.
    """
    words_by_start = defaultdict(list)
    for start, *word in candidates:
        words_by_start[start].append(word)
    paths = [
        {TEXT_START: _ViterbiPath(0.0, 0, TEXT_START, start_backoff)},
        *({} for _ in run),
    ]
    oov_path = _ViterbiPath(math.inf, 0, TEXT_START, 0.0)
    for start, incoming in enumerate(paths[:-1]):
        backoff_cost, backoff_prev = min(
            (path.cost + path.backoff, prev) for prev, path in incoming.items()
        )
        for word, cost, backoff in words_by_start[start]:
            transitions = (
                (path.cost + bigram_costs.get((prev, word), math.inf), prev)
                for prev, path in incoming.items()
            )
            total_cost, prev = min((backoff_cost + cost, backoff_prev), *transitions)
            paths[start + len(word)][word] = _ViterbiPath(
                total_cost, start, prev, backoff
            )
        oov_path = min(
            oov_path,
            _ViterbiPath(backoff_cost + unknown_cost, start, backoff_prev, 0.0),
        )
        oov_path = paths[start + 1][UNKNOWN_WORD] = oov_path._replace(
            cost=oov_path.cost + LETTER_COST
        )

    segments, end, path = [], len(run), min(paths[-1].values())
    while end:
        segments.append(run[path.word_start : end])
        end, path = path.word_start, paths[path.word_start][path.previous]
    return " ".join(reversed(segments))


def with_divisions(text: str, divisions: Iterable[str]) -> str:
    """Apply the lowercase segmentations in ``divisions`` to the letter runs of long tokens, preserving case."""
    segmentation_by_run = {
        segmentation.replace(" ", ""): segmentation for segmentation in divisions
    }

    def segment_run(match: re.Match) -> str:
        letters = iter(match[0])
        return "".join(
            " " if char == " " else next(letters)
            for char in segmentation_by_run.get(match[0].lower(), match[0])
        )

    tokens = text.split(" ")
    return " ".join(
        (
            LETTER_RUN_PATTERN.sub(segment_run, token)
            if len(token) > MAX_UNSPLIT_TOKEN_LENGTH
            else token
        )
        for token in tokens
    )
