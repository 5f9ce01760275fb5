"""Text quality metrics, and heuristic rules that filter low-quality text in any space-delimited language.

Words are delimited by ASCII whitespace and lines by line feeds. Most thresholds come from Rae et al.,
"Scaling Language Models" (2021).
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NOT_SPACE}+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = rf"{SPACE}[^a-z\x20\x09-\x0D\p{{L}}]++(?!{NOT_SPACE})"
NON_BLANK_LINE_PATTERN = rf"{NOT_SPACE}[^\n]*+"
BULLET_LINE_PATTERN = r"\n[ \t]*+[-*•‣◦·]"
ELLIPSIS_LINE_PATTERN = r"[.…](?<=\.\.\.|…)[ \t\r]*+(?![^\n])"
WINDOW_WORDS = 3
# A window's hash and position are packed into one 64-bit key. These bits can index every word of any Spark string.
POSITION_BITS = 30
QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class Text:
    """A non-null text column. Its ``QUALITY_METRICS`` are computed on demand unless precomputed in ``known``."""

    value: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, metric: str) -> Column:
        return (
            self.known[metric]
            if metric in self.known
            else self._measures(self._words)[metric]().cast("long")
        )

    def all_measures(self) -> Column:
        """Return a struct of all metrics, tokenizing the text only once."""

        def build_struct(words: Column) -> Column:
            return struct(
                *(
                    metric().cast("long").alias(name)
                    for name, metric in self._measures(words).items()
                )
            )

        return _bind_once(self._words, build_struct)

    def count(self, pattern: str) -> Column:
        """Count the matches of ``pattern``. A line feed is prepended so the first line matches like any other."""
        return regexp_count(concat(lit("\n"), self.value), lit(pattern)).cast("long")

    @property
    def _words(self) -> Column:
        return regexp_extract_all(self.value, lit(WORD_PATTERN), 0)

    def _measures(self, words: Column) -> dict[str, Callable[[], Column]]:
        return {
            "n_words": lambda: size(words),
            "word_chars": lambda: length(array_join(words, "")),
            "n_symbols": lambda: self.count(SYMBOL_PATTERN),
            "n_dup_lines": lambda: _count_duplicate_lines(self.value),
            "n_repeat_words": lambda: _bind_once(words, _count_repeated_words),
        }


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], Column]
    """A predicate that is true when a text fails the rule. Null counts as passing."""


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return _bind_once(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a three-word window that occurs more than once, including its first occurrence.

    Sorting makes equal windows adjacent, so this takes O(n log n) time. Hashes are sorted first, which is much
    faster, and only the windows that share a hash are then sorted by their words.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(WINDOW_WORDS)
        ]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), POSITION_BITS).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    num_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    keys = transform(
        array_repeat(lit(0), num_windows), lambda _, start: encode_key(start)
    )
    candidates = _filter_to_duplicates(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0
    )
    starts = _filter_to_duplicates(
        transform(candidates, decode_key), lambda a, b: a["words"] == b["words"]
    )["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda i: sequence(i, i + (WINDOW_WORDS - 1))))
        )
    )


def _filter_to_duplicates(
    values: Column, matches: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and keep those that match an adjacent element."""

    def keep_adjacent_matches(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: matches(x, get(ordered, i - 1))
            | matches(x, get(ordered, i + 1)),
        )

    return _bind_once(sort_array(values), keep_adjacent_matches)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    """Check whether ``count`` exceeds ``percent`` of ``total``, skipping ``total`` in the common case of a 0 count."""
    return _bind_once(
        count, lambda count: (count > 0) & (100 * count > percent * total)
    )


def _has_abnormal_word_length(text: Text) -> Column:
    return _bind_once(
        try_divide(text["word_chars"], text["n_words"]),
        lambda mean: ~mean.between(3, 12),
    )


BASE_RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda text: _exceeds_percent(text["n_repeat_words"], 50, text["n_words"]),
    ),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", _has_abnormal_word_length),
    Rule(
        "symbols", lambda text: _exceeds_percent(text["n_symbols"], 10, text["n_words"])
    ),
    Rule(
        "few_letters",
        lambda text: _exceeds_percent(
            text.count(NON_ALPHA_WORD_PATTERN), 20, text["n_words"]
        ),
    ),
    Rule(
        "shouting",
        lambda text: _exceeds_percent(
            text.count(r"\p{Lu}\p{Lu}++"), 50, text["n_words"]
        ),
    ),
    Rule(
        "repeated_lines",
        lambda text: _exceeds_percent(
            text["n_dup_lines"], 30, text.count(NON_BLANK_LINE_PATTERN)
        ),
    ),
    Rule(
        "bullet_lines",
        lambda text: _exceeds_percent(
            text.count(BULLET_LINE_PATTERN), 90, text.count(NON_BLANK_LINE_PATTERN)
        ),
    ),
    Rule(
        "cut_off_lines",
        lambda text: _exceeds_percent(
            text.count(ELLIPSIS_LINE_PATTERN), 30, text.count(NON_BLANK_LINE_PATTERN)
        ),
    ),
    Rule(
        "broken_encoding",
        lambda text: _exceeds_percent(text.count("\ufffd"), 1, length(text.value)),
    ),
    Rule("placeholder", lambda text: text.value.rlike("[Ll]orem ipsum")),
)
