"""Word segmentation for messages typed without spaces."""

from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, log, rint, sha2

from memowatch.errors import require_columns
from memowatch.functions.segmentation import split_tokens, make_token_splitter
from memowatch.functions.text import extract_terms
from memowatch.operators.skew import collect_if_small, join_skewed
from memowatch.session import ThreadSafeCachedProperty, checkpoint, max_broadcast_rows

# A word's cost is ln(total occurrences / its occurrences), scaled and rounded to an integer so that ties are exact.
COST_SCALE = 1000


class Splitter(Protocol):
    @property
    def costs(self) -> Any:
        """Costs precomputed from the splitter's tables. Access this early to overlap computing them with other work."""

    def split(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Segment the non-null text ``column`` and write the space-separated result to ``into``."""


class WordSplitter:
    """Segments long tokens into words using a dictionary with columns ``word`` and ``occurrences``."""

    def __init__(self, dictionary_df: DataFrame):
        require_columns(
            dictionary_df.columns, ["word", "occurrences"], "the splitter's dictionary"
        )
        self.dictionary = dictionary_df.select("word", "occurrences").where(
            "occurrences >= 1"
        )

    def split(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Segment the non-null text ``column`` and write the space-separated result to ``into``."""
        costs = self.costs
        if costs is None:
            return self._split_by_joining(checkpoint(df), column, into)

        @arrow_udf("string")
        def split_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split_token = make_token_splitter(costs.value)
            return (split_tokens(texts, split_token) for texts in batches)

        return df.withColumn(into, split_words(column))

    @ThreadSafeCachedProperty
    def costs(self) -> Broadcast | None:
        """A broadcast mapping from word to cost, or None if the dictionary is too large to broadcast."""
        table = collect_if_small(
            self.dictionary, max_broadcast_rows(self.dictionary.sparkSession)
        )
        if table is None:
            return None
        counts = table["occurrences"].to_numpy().astype(float)
        costs = np.rint(COST_SCALE * np.log(counts.sum() / counts)).astype(int)
        sc = self.dictionary.sparkSession.sparkContext
        return sc.broadcast(
            dict(zip(table["word"].to_pylist(), costs.tolist(), strict=True))
        )

    def _split_by_joining(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Segment by joining each text to only the words it contains, for dictionaries too large to broadcast."""
        total_count, max_word_length = self.dictionary.selectExpr(
            "sum(double(occurrences))", "max(length(word))"
        ).first()
        cost = rint(COST_SCALE * log(total_count / col("occurrences"))).cast("long")
        costs_df = self.dictionary.select("word", cost.alias("cost"))
        substrings_df = (
            df.select(column)
            .distinct()
            .select(
                sha2(column, 256).alias("digest"),
                explode(extract_terms(col(column))).alias("term"),
            )
            .selectExpr("digest", "term", "explode(sequence(1, length(term))) AS start")
            .selectExpr("digest", f"substr(term, start, {max_word_length}) AS rest")
            .selectExpr(
                "digest",
                "explode(transform(sequence(1, length(rest)), n -> left(rest, n))) AS word",
            )
            .distinct()
        )
        matched_words_df = (
            substrings_df.join(costs_df, "word")
            .groupBy("digest")
            .agg(expr("collect_list((word, cost)) AS entries"))
        )

        @arrow_udf("string")
        def split_words(texts: pa.Array, entries: pa.Array) -> pa.Array:
            def split_text(text: str, text_entries: list[dict] | None) -> str:
                split_token = make_token_splitter(
                    {entry["word"]: entry["cost"] for entry in text_entries or []}
                )
                return " ".join(map(split_token, text.split(" ")))

            return pa.array(
                map(split_text, texts.to_pylist(), entries.to_pylist()), pa.string()
            )

        keyed_df = df.withColumn("digest", sha2(column, 256))
        joined_df = join_skewed(
            keyed_df, checkpoint(matched_words_df), ["digest"], "left"
        )
        return joined_df.withColumn(into, split_words(column, "entries")).drop(
            "digest", "entries"
        )
