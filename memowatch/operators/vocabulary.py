"""Vocabulary analysis of descriptions: word counts, the splitter's dictionary, and terms that indicate abuse."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    split,
)

from memowatch.columns import PAIR_MONTH_KEYS
from memowatch.functions.segmentation import MAX_UNSPLIT_TOKEN_LENGTH
from memowatch.functions.text import extract_terms
from memowatch.models.signal import compute_signals
from memowatch.models.splitter import Splitter, WordSplitter
from memowatch.models.text_models import TextModels
from memowatch.operators.cleaning import (
    normalize_text,
    with_clean_description,
    with_decoded_description,
)
from memowatch.operators.prepare import select_descriptions
from memowatch.operators.signals import ALERT_THRESHOLD, SignalFamily, with_signals
from memowatch.operators.skew import join_skewed
from memowatch.session import checkpoint

CLEANING_STEPS = ["escapes", "digits", "splitting"]


def each_word(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per word. A non-outer explode would make Spark compute the array twice."""
    return texts.selectExpr("*", "posexplode_outer(words) AS (position, word)").where(
        "word IS NOT NULL"
    )


def count_words(payments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count each word's occurrences, and the distinct payments and senders that use it."""
    occurrences = (
        select_descriptions(payments, "sender_id")
        .distinct()
        .select(
            "sender_id",
            sort_array(extract_terms(normalize_text(col("tx_description")))).alias(
                "words"
            ),
        )
        .transform(each_word)
        .selectExpr(
            "word",
            "sender_id",
            "word IS DISTINCT FROM get(words, position - 1) AS first_in_payment",
        )
    )
    sender_counts = occurrences.groupBy("word", "sender_id").agg(
        expr("count(*) AS occurrences"), expr("count_if(first_in_payment) AS payments")
    )
    word_counts = sender_counts.groupBy("word").agg(
        expr("sum(occurrences) AS occurrences"),
        expr("sum(payments) AS payments"),
        expr("count(sender_id) AS senders"),
    )
    dictionary_words = dictionary.selectExpr("word", "true AS in_dictionary")
    return word_counts.join(dictionary_words, "word", "left").fillna(
        {"in_dictionary": False}
    )


def count_long_tokens(payments: DataFrame) -> DataFrame:
    """Return the distinct tokens that are long enough to be split, with their frequency in ``uses``."""
    token = explode(split(normalize_text(col("tx_description")), " "))
    tokens = select_descriptions(payments).distinct().select(token.alias("token"))
    return (
        tokens.where(length("token") > MAX_UNSPLIT_TOKEN_LENGTH)
        .groupBy("token")
        .agg(count("*").alias("uses"))
    )


def adapt_dictionary(
    payments: DataFrame, dictionary: DataFrame, num_iterations: int = 3
) -> DataFrame:
    """Iteratively segment the long tokens and add the resulting word counts to the original dictionary's."""
    tokens = checkpoint(count_long_tokens(payments))
    original_df = WordSplitter(dictionary).dictionary
    adapted_df = original_df.selectExpr("word", "0L AS uses", "occurrences")
    for _ in range(num_iterations):
        segmented_df = WordSplitter(adapted_df).split(tokens, "token", into="pieces")
        word_counts = (
            segmented_df.select(
                explode(extract_terms(col("pieces"))).alias("word"), "uses"
            )
            .groupBy("word")
            .sum("uses")
        )
        joined_df = original_df.join(
            word_counts.toDF("word", "uses"), "word", "left"
        ).fillna({"uses": 0})
        adapted_df = checkpoint(
            joined_df.selectExpr("word", "uses", "occurrences + uses AS occurrences")
        )
    return adapted_df


def find_obfuscated_hostility(payments: DataFrame, models: TextModels) -> DataFrame:
    """Return payments that are hostile only after cleaning, with the first cleaning step that reaches the threshold."""
    step_names = ["raw", *CLEANING_STEPS]
    texts = (
        with_decoded_description(select_descriptions(payments))
        .selectExpr("txn_id", "tx_description AS raw", "decoded_description AS escapes")
        .withColumn("digits", normalize_text(col("raw")))
    )
    # Skip scoring for steps that leave the text unchanged, since the score would be the same.
    changed_texts_sql = ", ".join(
        f"nullif({after}, {before})" for before, after in pairwise(step_names)
    )
    steps_df = (
        models.splitter.split(texts, "digits", into="splitting")
        .selectExpr(
            "txn_id",
            f"posexplode(IF(splitting = raw, NULL, array(raw, {changed_texts_sql}))) AS (step, text)",
        )
        .where("text IS NOT NULL")
        .dropDuplicates(["txn_id", "step"])
    )
    return (
        compute_signals(
            steps_df, ["txn_id", "step"], models.toxicity.toxicity(col("text"))
        )
        .groupBy("txn_id")
        .agg(
            min_by("toxicity", "step").alias("raw_toxicity"),
            max_by("toxicity", "step").alias("toxicity"),
            lit(step_names)[
                expr(f"min(IF(toxicity >= {ALERT_THRESHOLD}, step, NULL))")
            ].alias("revealed_by"),
        )
        .where(f"raw_toxicity < {ALERT_THRESHOLD} AND toxicity >= {ALERT_THRESHOLD}")
    )


def compute_term_log_odds(
    raw_payments: DataFrame, verdicts: DataFrame, splitter: Splitter, weights: DataFrame
) -> DataFrame:
    """Compute the smoothed log odds ratio of confirmed to cleared cases for each term in a labeled case."""
    labels = checkpoint(verdicts.select(*PAIR_MONTH_KEYS, "label"))
    texts = checkpoint(
        join_skewed(
            raw_payments.select(*PAIR_MONTH_KEYS, "tx_description"),
            labels,
            PAIR_MONTH_KEYS,
        ).distinct()
    )
    label_count_exprs = [
        expr("count_if(label = 1) AS confirmed_cases"),
        expr("count_if(label = 0) AS cleared_cases"),
    ]
    case_totals = (
        texts.select(*labels.columns).distinct().agg(*label_count_exprs).first()
    )

    def log_odds_sql(count_column: str) -> str:
        return f"ln(({count_column} + 0.5D) / ({case_totals[count_column]} - {count_column} + 0.5D))"

    toxicity_weights = weights.where("class_name = 'toxicity'").selectExpr(
        "token AS term", "weight AS toxicity_weight"
    )
    return (
        with_clean_description(texts, splitter)
        .select(
            *labels.columns,
            explode(extract_terms(col("processed_description"))).alias("term"),
        )
        .distinct()
        .groupBy("term")
        .agg(*label_count_exprs)
        .selectExpr(
            "*",
            f"{log_odds_sql('confirmed_cases')} - {log_odds_sql('cleared_cases')} AS log_odds",
        )
        .join(toxicity_weights, "term", "left")
    )


def find_frequent_hostile_phrases(
    payments: DataFrame, models: TextModels, min_share: float = 0.005
) -> DataFrame:
    """Return the bigrams that each account for at least ``min_share`` of all bigrams in hostile messages."""
    scored_df = with_signals(
        select_descriptions(payments),
        models,
        [SignalFamily.TOXICITY],
        bulky=["processed_description"],
    )
    bigram_counts = checkpoint(
        scored_df.where(col("toxicity") >= ALERT_THRESHOLD)
        .select(extract_terms(col("processed_description")).alias("words"))
        .transform(each_word)
        .where("position > 0")
        .groupBy(expr("concat(words[position - 1], ' ', word) AS phrase"))
        .agg(count("*").alias("occurrences"))
    )
    total_bigrams = bigram_counts.agg(F.sum("occurrences")).first()[0] or 0
    return bigram_counts.selectExpr("*", f"{total_bigrams}L AS total_phrases").where(
        f"occurrences >= {min_share} * total_phrases"
    )
