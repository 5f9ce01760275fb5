"""Detect and correct toxic words that were respelt to evade the text model, such as 'w0rthl3ss'."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    unhex,
)

from memowatch.columns import BIAS_TERM, PAIR_KEYS
from memowatch.functions.text import ascii_lower
from memowatch.models.signal import compute_signals
from memowatch.models.text_models import TextModels
from memowatch.operators.cleaning import with_decoded_description, strip_digits
from memowatch.operators.edit_distance import join_by_edit_distance
from memowatch.operators.prepare import select_descriptions
from memowatch.operators.signals import ALERT_THRESHOLD
from memowatch.operators.skew import join_skewed, repartition_by_row_count
from memowatch.operators.vocabulary import each_word
from memowatch.session import checkpoint

# Digits and asterisks are used as letter substitutes, so they count as word characters.
WORD_CHARACTERS = "A-Za-z0-9*"
MIN_RESPELLING_LENGTH = 4
MIN_TARGET_WEIGHT = 2.5
# Shorter targets allow only one edit, because two edits would match almost any short word.
MIN_LENGTH_FOR_TWO_EDITS = 5


@dataclass(frozen=True)
class EditDistanceCorrector:
    """Cleaning step that corrects respelt words before scores and features are computed.

    Each run looks up repairs for its own words with :func:`find_repairs`. Repairs depend only on the two reference
    tables, so a text gets the same result in any file, delivery or micro-batch.
    """

    dictionary: DataFrame
    weights: DataFrame
    min_weight: float = MIN_TARGET_WEIGHT

    def repair(self, df: DataFrame, column: str) -> DataFrame:
        """Return all rows with respelt words in ``column`` corrected. Each distinct affected text is rebuilt once."""
        hashed = checkpoint(df.withColumn("text_digest", unhex(sha2(column, 256))))
        texts = hashed.select("text_digest", col(column).alias("text"))
        repairs = find_repairs(texts, self.dictionary, self.weights, self.min_weight)
        repaired = checkpoint(
            repair_texts(texts, repairs, "text_digest").select(
                "text_digest", "repaired_text"
            )
        )
        joined = join_skewed(hashed, repaired, ["text_digest"], "left", to_fit=True)
        return joined.withColumn(column, coalesce("repaired_text", column)).select(
            df.columns
        )


def decode_payment_texts(payments: DataFrame) -> DataFrame:
    """Return deduplicated payments with ``sender_id`` and the decoded description as ``text``, checkpointed."""
    decoded = with_decoded_description(
        select_descriptions(payments, "sender_id").distinct()
    )
    return checkpoint(
        decoded.selectExpr("txn_id", "sender_id", "decoded_description AS text")
    )


def find_repairs(
    texts: DataFrame,
    dictionary: DataFrame,
    weights: DataFrame,
    min_weight: float = MIN_TARGET_WEIGHT,
) -> DataFrame:
    """Fuzzy-match each out-of-vocabulary ``word`` to its nearest target, returned as ``repair`` with its ``distance``.

    The vocabulary is the splitter's ``dictionary`` plus the tokens in ``weights``. Targets are tokens with a toxicity
    weight of at least ``min_weight``. Ties are broken by code point order, and unmatched words are omitted.
    """
    vocabulary = dictionary.select("word").union(weights.select("token")).distinct()
    distinct_words = _words(texts).select("word").distinct()
    targets = weights.where(
        (col("class_name") == "toxicity") & (col("weight") >= min_weight)
    ).selectExpr(
        "token AS target",
        f"IF(length(token) < {MIN_LENGTH_FOR_TWO_EDITS}, 1, 2) AS max_edits",
    )
    matches = join_by_edit_distance(
        distinct_words.join(vocabulary, "word", "left_anti"),
        targets.where(col("target") != BIAS_TERM),
    )
    nearest = matches.groupBy("word").agg(
        F.min(struct("distance", "target")).alias("nearest")
    )
    return checkpoint(
        nearest.selectExpr("word", "nearest.target AS repair", "nearest.distance")
    )


def count_respellings(texts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Count the ``occurrences`` and the distinct ``payments`` and ``senders`` for each word in ``repairs``."""
    occurrences = join_skewed(_words(texts), repairs, ["word"], to_fit=True)
    return occurrences.groupBy(*repairs.columns).agg(
        count("*").alias("occurrences"),
        count_distinct("txn_id").alias("payments"),
        count_distinct("sender_id").alias("senders"),
    )


def repair_texts(
    texts: DataFrame, repairs: DataFrame, key: str = "txn_id"
) -> DataFrame:
    """Return ``text``, the ordered ``words`` and ``repairs``, and ``repaired_text`` for each ``key`` with a respelt word."""
    affected_keys = (
        join_skewed(_words(texts), repairs, ["word"], "left_semi", to_fit=True)
        .select(key)
        .distinct()
    )
    affected_texts = join_skewed(
        texts.select(key, "text"),
        checkpoint(affected_keys),
        [key],
        "left_semi",
        to_fit=True,
    )
    token_array = regexp_extract_all(
        "text", lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+"), 0
    )
    tokens = (
        checkpoint(affected_texts.distinct())
        .select(key, posexplode_outer(token_array).alias("position", "piece"))
        .withColumn("word", ascii_lower(col("piece")))
    )
    joined = join_skewed(tokens, repairs, ["word"], "left", to_fit=True)
    sorted_tokens = sort_array(
        collect_list(struct("position", "piece", "word", "repair"))
    ).alias("pieces")
    return (
        repartition_by_row_count(joined, [key], tokens.count())
        .groupBy(key)
        .agg(sorted_tokens)
        .selectExpr(
            key,
            "array_join(pieces.piece, '') AS text",
            "filter(pieces, part -> part.repair IS NOT NULL).word AS words",
            "array_compact(pieces.repair) AS repairs",
            "array_join(transform(pieces, part -> coalesce(part.repair, part.piece)), '') AS repaired_text",
        )
    )


def rescore_repaired(repaired: DataFrame, models: TextModels) -> DataFrame:
    """Score the output of :func:`repair_texts`, replacing its two texts with ``toxicity`` and ``repaired_toxicity``."""
    repaired = checkpoint(repaired)
    unpivoted = repaired.selectExpr(
        "txn_id", "stack(2, false, text, true, repaired_text) AS (is_repaired, text)"
    )
    cleaned = models.splitter.split(
        unpivoted.withColumn("text", strip_digits(col("text"))), "text", into="text"
    )
    scored = compute_signals(
        cleaned, ["txn_id", "is_repaired"], models.toxicity.toxicity(col("text"))
    )
    scores = scored.groupBy("txn_id").agg(
        min_by("toxicity", "is_repaired").alias("toxicity"),
        max_by("toxicity", "is_repaired").alias("repaired_toxicity"),
    )
    return repaired.select("txn_id", "words", "repairs").join(scores, "txn_id")


def count_respelt_payments_by_pair(
    deliveries: DataFrame, dictionary: DataFrame, weights: DataFrame
) -> DataFrame:
    """Count deduplicated ``respelt_payments`` for each pair that used a respelling."""
    decoded = with_decoded_description(deliveries).selectExpr(
        "txn_id", *PAIR_KEYS, "decoded_description AS text"
    )
    texts = checkpoint(decoded)
    occurrences = join_skewed(
        _words(texts),
        find_repairs(texts, dictionary, weights),
        ["word"],
        "left_semi",
        to_fit=True,
    )
    return occurrences.groupBy(*PAIR_KEYS).agg(
        count_distinct("txn_id").alias("respelt_payments")
    )


def with_original_and_repaired_scores(
    pairs: DataFrame, original_scores: DataFrame, repaired_scores: DataFrame
) -> DataFrame:
    """Join ``pairs`` to their original and repaired probabilities, marking those flagged only after repair."""
    renamed_scores = repaired_scores.selectExpr(
        *PAIR_KEYS, "probability_abuse AS repaired_probability"
    )
    # Force sort-merge joins: the score tables cover every pair, and Spark would broadcast them if it underestimated their size.
    joined = pairs.join(
        original_scores.select(*PAIR_KEYS, "probability_abuse").hint("merge"), PAIR_KEYS
    ).join(renamed_scores.hint("merge"), PAIR_KEYS)
    crosses_threshold = f"probability_abuse < {ALERT_THRESHOLD} AND repaired_probability >= {ALERT_THRESHOLD}"
    return joined.withColumn("newly_flagged", expr(crosses_threshold))


def _words(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per lowercased ``word`` of at least ``MIN_RESPELLING_LENGTH`` characters."""
    pattern = lit(f"[{WORD_CHARACTERS}]{{{MIN_RESPELLING_LENGTH},}}")
    tokenized = texts.withColumn(
        "words", regexp_extract_all(ascii_lower(col("text")), pattern, 0)
    )
    return each_word(tokenized).select(*texts.drop("text").columns, "word")
