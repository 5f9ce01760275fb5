"""Pluggable models that compute signals from a description."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from memowatch.models.sentiment import SentimentLexicon
from memowatch.models.signal import EmotionModel, SentimentModel, ToxicityModel
from memowatch.models.splitter import Splitter, WordSplitter
from memowatch.models.token_weights import TokenWeightModel


class SpellingCorrector(Protocol):
    def repair(self, df: DataFrame, column: str) -> DataFrame:
        """Return all rows with altered spellings corrected in the decoded, non-null text ``column``."""


@dataclass(frozen=True)
class TextModels:
    """The text models used by a job. Override any with ``dataclasses.replace``. Model tables are read lazily."""

    splitter: Splitter
    toxicity: ToxicityModel
    emotion: EmotionModel
    sentiment: SentimentModel
    repairer: SpellingCorrector | None = None

    @classmethod
    def from_tables(
        cls,
        splitter_words_df: DataFrame,
        token_weights_df: DataFrame,
        valence_lexicon_df: DataFrame,
    ) -> "TextModels":
        linear_model = TokenWeightModel(token_weights_df)
        return cls(
            WordSplitter(splitter_words_df),
            linear_model,
            linear_model,
            SentimentLexicon(valence_lexicon_df),
        )
