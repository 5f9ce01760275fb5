"""Ten basic text statistics for a description, covering length, words, letter case, punctuation and digits."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, size

from memowatch.functions import text as T
from memowatch.models.signal import Signal


def compute_text_statistics(text: Column, compat: bool = False) -> Signal:
    """Build the text statistics signal.

    Lengths are in code points and flags are 0 or 1. With ``compat``, both digit flags are always 1.
    """
    stat_cols = {
        "length_transaction": length(text),
        "mixedcase": T.is_mixed_case(text),
        "lowercase": T.is_lower(text),
        "upper_case": T.is_upper(text),
        "number_words": size("words"),
        "punctuation_found": T.has_punctuation(text),
        "all_punctuation_or_number": lit(True) if compat else T.is_only_symbols(text),
        "number_contains": lit(True) if compat else T.has_digit(text),
        "longest_word": expr("array_max(transform(words, word -> length(word)))"),
    }
    return Signal(
        tokens={"words": T.words(text)},
        per_text=stat_cols,
        results={
            **{name: f"coalesce(int({name}), 0)" for name in stat_cols},
            "words_prop_length": "number_words / greatest(length_transaction, 1)",
        },
    )
