"""Rule-based sentiment scoring based on VADER (Hutto and Gilbert, ICWSM 2014), using joins against a lexicon table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    expr,
    lit,
    nullifzero,
    octet_length,
    replace,
)

from memowatch.errors import require_columns
from memowatch.functions.text import normalize_words, words
from memowatch.models.signal import Signal
from memowatch.operators.skew import broadcast_if_small
from memowatch.session import ThreadSafeCachedProperty

# Published constants for the five rules: capitalization, degree modifiers, negation, 'but' and '!'.
CAPITALS_BOOST = 0.733
BOOSTER_WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
COMPOUND_SMOOTHING = 15


class SentimentLexicon:
    """Scores raw text using a lexicon with columns ``token``, ``kind`` (word, booster or negator) and ``valence``."""

    def __init__(self, lexicon: DataFrame):
        require_columns(
            lexicon.columns, ["token", "kind", "valence"], "the valence lexicon"
        )
        self.lexicon = lexicon

    def sentiment(self, text: Column) -> Signal:
        return Signal(
            tokens={"words": words(text), "forms": normalize_words(text)},
            per_text={
                "but_position": nullifzero(array_position("forms", "but")) - 1,
                "has_lower_case": text.rlike("[a-z]"),
                "exclamations": octet_length(text)
                - octet_length(replace(text, lit("!"))),
            },
            per_token={
                "place": "token_no",
                "word": "get(words, token_no)",
                "form_0": "get(forms, token_no)",
                **{
                    f"form_{lag}": f"get(forms, token_no - {lag})"
                    for lag in BOOSTER_WEIGHT_BY_DISTANCE
                },
            },
            look_up=partial(_with_word_valence, self._entries),
            sums={
                "value_total": "value",
                "positive_total": "IF(value > 0, value + 1, 0)",
                "negative_total": "IF(value < 0, 1 - value, 0)",
                "plain_words": "int(word IS NOT NULL AND value = 0)",
            },
            results=_build_score_expressions(),
        )

    @ThreadSafeCachedProperty
    def _entries(self) -> DataFrame:
        return broadcast_if_small(self.lexicon.select("token", "kind", "valence"))


def _with_word_valence(lexicon: DataFrame, tokens: DataFrame) -> DataFrame:
    """Look up each word and, for sentiment words, the three preceding words, then apply the valence rules."""
    for lag in [0, *BOOSTER_WEIGHT_BY_DISTANCE]:
        join_key = f"IF(kind_0 = 'word', form_{lag}, NULL)" if lag else "form_0"
        lookup_df = lexicon.toDF(f"token_{lag}", f"kind_{lag}", f"valence_{lag}")
        tokens = tokens.join(lookup_df, expr(f"{join_key} = token_{lag}"), "left")

    boosts = [f"IF(has_lower_case AND word NOT RLIKE '[a-z]', {CAPITALS_BOOST}D, 0)"]
    factors = []
    for lag, weight in BOOSTER_WEIGHT_BY_DISTANCE.items():
        boosts.append(f"IF(kind_{lag} = 'booster', valence_{lag} * {weight}D, 0)")
        factors.append(f"IF(kind_{lag} = 'negator', {NEGATION_FACTOR}D, 1)")
    factors.append(
        f"IF(place < but_position, {BEFORE_BUT}D, IF(place > but_position, {AFTER_BUT}D, 1))"
    )
    adjusted_valence = f"(valence_0 + sign(valence_0) * ({' + '.join(boosts)})) * {' * '.join(factors)}"
    return tokens.selectExpr(
        "*", f"IF(kind_0 = 'word', {adjusted_valence}, 0) AS value"
    )


def _build_score_expressions() -> dict[str, str]:
    """Build the SQL for each score. Exclamation marks amplify the valence sum and the dominant polarity."""
    emphasis = f"least(exclamations, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D"
    valence_sum = f"(value_total + sign(value_total) * {emphasis})"
    numerators = {
        "neg": f"(negative_total + IF(negative_total > positive_total, {emphasis}, 0))",
        "neu": "plain_words",
        "pos": f"(positive_total + IF(positive_total > negative_total, {emphasis}, 0))",
    }
    denominator = " + ".join(numerators.values())
    proportions = {
        name: f"{numerator} / greatest({denominator}, 1)"
        for name, numerator in numerators.items()
    }
    return {
        **proportions,
        "compound": f"{valence_sum} / sqrt({valence_sum} * {valence_sum} + {COMPOUND_SMOOTHING})",
    }
