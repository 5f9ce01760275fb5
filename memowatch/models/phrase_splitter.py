"""Word segmentation with a bigram language model that keeps out-of-vocabulary words intact.

Each run of letters is segmented as an independent phrase, using the Viterbi algorithm over bigrams (Norvig,
"Natural Language Corpus Data", 2009) with Witten-Bell smoothing. The model stays in DataFrames, so it can be any
size: each distinct run is joined to only the words and bigrams that occur in it.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    explode_outer,
    length,
    sha2,
    unhex,
    when,
)

from memowatch.errors import require_columns
from memowatch.functions.fragments import aggregate, double_literal
from memowatch.functions.segmentation import (
    MAX_UNSPLIT_TOKEN_LENGTH,
    TEXT_START,
    segment_by_bigrams,
    with_divisions,
)
from memowatch.functions.text import extract_terms
from memowatch.models.splitter import WordSplitter
from memowatch.operators.skew import join_skewed
from memowatch.session import ThreadSafeCachedProperty, checkpoint

# Minimum occurrences in distinct phrases, and maximum length, for learning a word that is not in the dictionary.
PHRASES_TO_LEARN, LONGEST_LEARNED_WORD = 2, 20
# Interpolation weight of the dictionary frequency in a unigram probability; the phrase frequency gets the remainder.
DICTIONARY_WEIGHT = 0.3


def extract_phrases(texts_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct ``words`` arrays of the texts that contain a space between two letters.

    Other texts are skipped because they may be unsegmented. Deduplication makes repeated automated texts count once.
    """
    has_space = col(column).rlike("[A-Za-z] [A-Za-z]")
    return checkpoint(
        texts_df.select(
            when(has_space, extract_terms(col(column))).alias("words")
        ).distinct()
    ).dropna()


def count_bigrams(phrases_df: DataFrame) -> DataFrame:
    """Count each (``previous``, ``word``) bigram as ``uses``. ``previous`` is empty at the start of a phrase."""
    exploded_df = phrases_df.selectExpr(
        "words", "posexplode(words) AS (position, word)"
    )
    bigrams_df = exploded_df.selectExpr(
        f"coalesce(get(words, position - 1), '{TEXT_START}') AS previous", "word"
    )
    return aggregate(bigrams_df, ["previous", "word"], {"uses": "count(*)"})


def _structs_to_tuples(structs: pa.ListScalar) -> list[tuple]:
    """Convert an Arrow list of structs to a list of tuples. A null list becomes an empty list."""
    fields = structs.values.flatten() if structs.is_valid else []
    return list(zip(*(field.to_pylist() for field in fields), strict=True))


@dataclass(frozen=True)
class PhraseCosts:
    """Costs of the bigram model, as negative log probabilities."""

    words: DataFrame
    """The unigram ``cost`` of each ``word``, and the ``backoff`` added to the next word's cost for an unseen bigram."""
    pairs: DataFrame
    """The bigram ``cost`` of ``word`` given ``previous``."""
    start_backoff: float
    unknown: float
    """The base cost of an out-of-vocabulary word, excluding the cost of its letters."""
    longest_word: int


class PhraseSplitter:
    """Drop-in replacement for :class:`WordSplitter`. ``word_pairs`` is a stored result of :func:`count_bigrams`."""

    def __init__(self, dictionary_df: DataFrame, word_pairs: DataFrame):
        require_columns(
            word_pairs.columns, ["previous", "word", "uses"], "the word pairs"
        )
        self.dictionary = WordSplitter(dictionary_df).dictionary
        self.word_pairs = word_pairs

    def split(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """Segment the long tokens of the non-null text ``column`` and write the space-separated result to ``into``."""
        keyed_df = checkpoint(df.withColumn("text_digest", unhex(sha2(column, 256))))
        long_tokens = F.filter(
            F.split(column, " "), lambda token: length(token) > MAX_UNSPLIT_TOKEN_LENGTH
        )
        runs_df = keyed_df.select(
            "text_digest",
            explode_outer(extract_terms(array_join(long_tokens, " "))).alias("run"),
        )
        runs_df = checkpoint(runs_df.dropna().distinct())
        segmented_df = checkpoint(self.divide(runs_df.select("run").distinct())).where(
            "division <> run"
        )
        agg_exprs = {"divisions": "array_join(collect_list(division), ',')"}
        per_text_df = checkpoint(
            aggregate(
                join_skewed(runs_df, segmented_df, ["run"]), ["text_digest"], agg_exprs
            )
        )

        @arrow_udf("string")
        def apply_segmentations(texts: pa.Array, segmentations: pa.Array) -> pa.Array:
            segmentation_lists = (
                (value or "").split(",") for value in segmentations.to_pylist()
            )
            return pa.array(
                map(with_divisions, texts.to_pylist(), segmentation_lists), pa.string()
            )

        joined_df = join_skewed(keyed_df, per_text_df, ["text_digest"], "left")
        return joined_df.withColumn(
            into, apply_segmentations(column, "divisions")
        ).drop("text_digest", "divisions")

    def divide(self, runs_df: DataFrame) -> DataFrame:
        """Return each distinct ``run`` of lowercase letters with its most likely segmentation as ``division``."""
        costs = self.costs
        keyed_df = checkpoint(
            runs_df.select(unhex(sha2("run", 256)).alias("run_digest"), "run")
        )
        spans_df = (
            keyed_df.selectExpr("*", "explode(sequence(0, length(run) - 1)) AS start")
            .selectExpr(
                "run_digest",
                "start",
                f"substr(run, start + 1, {costs.longest_word}) AS rest",
            )
            .selectExpr("*", "explode(sequence(1, length(rest))) AS letters")
            .selectExpr("run_digest", "start", "left(rest, letters) AS word")
        )
        matched_words_df = checkpoint(join_skewed(spans_df, costs.words, ["word"]))
        word_ends_df = matched_words_df.selectExpr(
            "run_digest", "start + length(word) AS start", "word AS previous"
        )
        word_ends_df = word_ends_df.union(
            keyed_df.selectExpr("run_digest", "0", f"'{TEXT_START}'")
        )
        candidate_bigrams_df = word_ends_df.join(
            matched_words_df.select("run_digest", "start", "word"),
            ["run_digest", "start"],
        )
        matched_bigrams_df = join_skewed(
            candidate_bigrams_df, costs.pairs, ["previous", "word"]
        )
        run_words_df = aggregate(
            matched_words_df,
            ["run_digest"],
            {"words": "collect_list((start, word, cost, backoff))"},
        )
        run_bigrams_df = aggregate(
            matched_bigrams_df,
            ["run_digest"],
            {"pairs": "collect_set((previous, word, cost))"},
        )
        start_backoff = costs.start_backoff
        unknown_cost = costs.unknown

        def segment_run(
            run: pa.StringScalar, words: pa.ListScalar, bigrams: pa.ListScalar
        ) -> str:
            bigram_costs = {
                (previous, word): cost
                for previous, word, cost in _structs_to_tuples(bigrams)
            }
            return segment_by_bigrams(
                run.as_py(),
                _structs_to_tuples(words),
                bigram_costs,
                start_backoff,
                unknown_cost,
            )

        @arrow_udf("string")
        def segment_runs(
            runs: pa.Array, words: pa.Array, bigrams: pa.Array
        ) -> pa.Array:
            # Convert from Arrow one run at a time: as Python objects, words and bigrams use over 10x the memory.
            return pa.array(map(segment_run, runs, words, bigrams), pa.string())

        lattices_df = keyed_df.join(run_words_df, "run_digest", "left").join(
            run_bigrams_df, "run_digest", "left"
        )
        return lattices_df.select(
            "run", segment_runs("run", "words", "pairs").alias("division")
        )

    @ThreadSafeCachedProperty
    def costs(self) -> PhraseCosts:
        unpivot_sql = "stack(2, word, uses, 0L, 0L, previous, 0L, uses, 1L) AS (word, uses, followed, followers)"
        dictionary_counts_df = self.dictionary.selectExpr(
            "word", "0L", "0L", "0L", "double(occurrences)"
        )
        agg_exprs = {
            name: f"sum({name})" for name in ("uses", "followed", "followers", "listed")
        }
        counts_df = checkpoint(
            aggregate(
                self.word_pairs.selectExpr(unpivot_sql, "0D AS listed").union(
                    dictionary_counts_df
                ),
                ["word"],
                agg_exprs,
            )
        )
        is_known = f"listed > 0 OR uses >= {PHRASES_TO_LEARN} AND length(word) <= {LONGEST_LEARNED_WORD}"
        backoff = "IF(followers > 0, ln((followed + followers) / followers), 0D)"
        stats = counts_df.selectExpr(
            "greatest(sum(listed), 1) AS listed",
            "greatest(sum(uses), 1) AS uses",
            f"(coalesce(sum(IF({is_known}, 0, uses)), 0) + 1) / (coalesce(sum(uses), 0) + 100) AS unknown",
            f"coalesce(max(IF(word = '{TEXT_START}', {backoff}, NULL)), 0D) AS start_backoff",
            f"coalesce(max(IF({is_known}, length(word), NULL)), 1) AS longest",
        ).first()

        unigram_prob = f"{DICTIONARY_WEIGHT} * listed / {double_literal(stats.listed)} + {1 - DICTIONARY_WEIGHT}D * uses / {stats.uses}"
        unigram_costs_df = counts_df.where(is_known).selectExpr(
            "word", f"-ln({unigram_prob}) AS cost", f"{backoff} AS backoff"
        )
        contexts_df = counts_df.selectExpr("word AS previous", "followed", "followers")
        bigram_costs_df = join_skewed(
            join_skewed(self.word_pairs, unigram_costs_df, ["word"]),
            contexts_df,
            ["previous"],
        ).selectExpr(
            "previous",
            "word",
            "-ln((uses + followers * exp(-cost)) / (followed + followers)) AS cost",
        )
        return PhraseCosts(
            unigram_costs_df,
            checkpoint(bigram_costs_df),
            stats.start_backoff,
            -math.log(stats.unknown),
            stats.longest,
        )
