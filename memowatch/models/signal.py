"""The interface between text models and the jobs that use them.

A model declares its columns as a :class:`Signal`. :func:`compute_signals` evaluates any number of signals
with a single explode and a single aggregation, instead of one of each per model.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame

from memowatch.functions.fragments import aggregate


@dataclass(frozen=True, kw_only=True)
class Signal:
    """Specification of the columns derived from a text. Each field may reference columns defined by earlier fields."""

    tokens: Mapping[str, Column] = field(default_factory=dict)
    """Token array columns. Arrays with the same name are shared across signals."""
    per_text: Mapping[str, Column] = field(default_factory=dict)
    """Small values computed once per text."""
    per_token: Mapping[str, str] = field(default_factory=dict)
    """SQL expressions that index the token arrays. A text has one row per ``token_no`` of its longest array."""
    look_up: Callable[[DataFrame], DataFrame] | None = None
    """Left-joins the token rows to the model's lookup tables."""
    sums: Mapping[str, str] = field(default_factory=dict)
    """SQL expressions summed over the token rows of each text."""
    results: Mapping[str, str]
    """SQL expressions for the output columns."""
    costly: bool = False
    """Whether the signal is expensive enough to justify deduplicating the texts and joining the results back."""


class ToxicityModel(Protocol):
    def toxicity(self, text: Column) -> Signal:
        """Return a signal with one score in [0, 1] per toxicity class."""


class EmotionModel(Protocol):
    def emotion(self, text: Column) -> Signal:
        """Return a signal with the column ``emotion``, the most likely of the seven emotions."""


class SentimentModel(Protocol):
    def sentiment(self, text: Column) -> Signal:
        """Return a signal with the proportions ``neg``, ``neu`` and ``pos``, and a ``compound`` score in [-1, 1]."""


def compute_signals(
    texts_df: DataFrame,
    key_cols: Sequence[str],
    *signals: Signal,
    bulky: Sequence[str] = (),
) -> DataFrame:
    """Return one row per text with the ``key_cols`` and ``bulky`` columns and the results of ``signals``.

    ``key_cols`` must uniquely identify a row. No shuffle is needed if ``texts_df`` is already partitioned by
    a subset of them. Pass columns with large values in ``bulky`` so that they are not duplicated for every token.
    """

    def merge_field(field_name: str) -> dict:
        return {
            name: value
            for signal in signals
            for name, value in getattr(signal, field_name).items()
        }

    def build_select_exprs(field_name: str) -> list[str]:
        return [f"{sql} AS {name}" for name, sql in merge_field(field_name).items()]

    df = texts_df.withColumns(merge_field("tokens")).withColumns(
        merge_field("per_text")
    )
    if merge_field("sums"):
        # Pack the per-text values into a single struct grouping key to keep the aggregation's generated code small.
        per_text_struct = (
            f"struct({', '.join(['true', *merge_field('per_text')])}) AS facts"
        )
        max_array_size = f"greatest(1, {', '.join(f'size({name})' for name in merge_field('tokens'))})"
        first_token_exprs = [
            f"IF(token_no = 0, {name}, NULL) AS {name}" for name in bulky
        ]
        df = (
            df.selectExpr("*", per_text_struct)
            .selectExpr("*", f"explode(sequence(0, {max_array_size} - 1)) AS token_no")
            .selectExpr(
                *key_cols,
                "facts",
                *merge_field("per_text"),
                *build_select_exprs("per_token"),
                *first_token_exprs,
            )
        )
        for look_up in dict.fromkeys(
            signal.look_up for signal in signals if signal.look_up
        ):
            df = look_up(df)
        agg_exprs = {
            name: f"sum(coalesce({sql}, 0))"
            for name, sql in merge_field("sums").items()
        }
        agg_exprs |= {name: f"get(collect_list({name}), 0)" for name in bulky}
        df = aggregate(df, [*key_cols, "facts"], agg_exprs).selectExpr("*", "facts.*")
    return df.selectExpr(*key_cols, *bulky, *build_select_exprs("results"))
