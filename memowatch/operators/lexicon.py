"""Find candidate words for the toxicity lexicon using distributional similarity and co-occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, expr, lit

from memowatch.functions.text import extract_terms
from memowatch.operators.cleaning import normalize_text
from memowatch.operators.skew import join_skewed
from memowatch.operators.vocabulary import each_word
from memowatch.session import checkpoint

# A context is a neighbouring word at one of these offsets.
CONTEXT_OFFSETS = (-2, -1, 1, 2)
CONTEXT_KEYS = ["offset", "neighbour"]
# Smoothing term added to each word's frequency, so one or two chance co-occurrences carry little weight.
PRIOR_COUNT = 6


def find_lexicon_candidates(
    payments: DataFrame,
    dictionary: DataFrame,
    weights: DataFrame,
    classes: Sequence[str] = ("insult", "threat"),
    min_seed_weight: float = 3.0,
    min_uses: int = 1,
    min_evidence: float = 0.0,
) -> DataFrame:
    """Find words with no weight in the model that are used like its known insults and threats.

    Seeds are words with a class weight of at least ``min_seed_weight``. Each candidate gets two
    scores from 0 to 1. ``similarity``, the cosine similarity of its context vector to the seed
    centroid, finds spelling variants that replace a seed. ``company``, the smoothed fraction of its
    occurrences near a seed, finds co-occurring slang. ``proposed_weight`` is the mean seed weight
    times the higher score. A word that is not ``in_dictionary`` must also be added to the
    dictionary, or word segmentation will split it before it reaches the model.
    """
    seeds = weights.where(
        col("class_name").isin(*classes) & (col("weight") >= min_seed_weight)
    )
    vectors = _build_context_vectors(_count_contexts(payments), min_uses)
    centroids = checkpoint(
        join_skewed(vectors, seeds, ["token"])
        .groupBy("class_name", *CONTEXT_KEYS)
        .agg(F.sum("value").alias("centre"))
    )
    oov_vectors = checkpoint(
        join_skewed(vectors, weights.select("token").distinct(), ["token"], "left_anti")
    )

    candidate_keys = ["token", "class_name", "uses"]
    dot_products = (
        join_skewed(oov_vectors, centroids, CONTEXT_KEYS)
        .groupBy(*candidate_keys)
        .agg(expr("sum(value * centre) AS overlap"))
    )
    seed_contexts = join_skewed(
        oov_vectors, seeds.withColumnRenamed("token", "neighbour"), ["neighbour"]
    )
    cooccurrence = seed_contexts.groupBy(*candidate_keys).agg(
        expr(f"least(sum(count) / (uses + {PRIOR_COUNT}), 1) AS company")
    )
    class_stats = (
        centroids.groupBy("class_name")
        .agg(expr("sqrt(sum(centre * centre)) AS length"))
        .join(
            seeds.groupBy("class_name").agg(avg("weight").alias("typical_weight")),
            "class_name",
        )
    )
    return (
        dot_products.join(cooccurrence, candidate_keys, "full")
        .fillna(0, ["overlap", "company"])
        .join(broadcast(class_stats), "class_name")
        .selectExpr(
            "*",
            "overlap / length AS similarity",
            "greatest(overlap / length, company) AS evidence",
        )
        .where(col("evidence") >= min_evidence)
        .join(dictionary.selectExpr("word AS token", "true AS listed"), "token", "left")
        .selectExpr(
            *candidate_keys,
            "similarity",
            "company",
            "evidence",
            "evidence * typical_weight AS proposed_weight",
            "listed IS TRUE AS in_dictionary",
        )
    )


def _count_contexts(payments: DataFrame) -> DataFrame:
    """Count word-context co-occurrences; offset 0 holds the word's own frequency.

    Word segmentation is skipped to keep slang intact. Word sequences are deduplicated so that
    repeated automated messages cannot dominate the counts.
    """
    sequences = payments.select(
        extract_terms(normalize_text(col("tx_description"))).alias("words")
    ).distinct()
    return checkpoint(
        each_word(sequences)
        .withColumn("offset", explode(lit([0, *CONTEXT_OFFSETS])))
        .selectExpr(
            "word AS token", "offset", "get(words, position + offset) AS neighbour"
        )
        .where("neighbour IS NOT NULL")
        .groupBy("token", *CONTEXT_KEYS)
        .count()
    )


def _build_context_vectors(counts: DataFrame, min_uses: int) -> DataFrame:
    """Build L2-normalised word vectors of positive pointwise mutual information (PPMI), weighted by sqrt(count)."""
    cooccurrences = counts.where("offset <> 0")
    total = cooccurrences.agg(F.sum("count")).first()[0] or 0
    token_totals = counts.groupBy("token").agg(
        expr("sum(IF(offset = 0, count, 0)) AS uses"),
        expr("sum(IF(offset = 0, 0, count)) AS token_total"),
    )
    context_totals = cooccurrences.groupBy(*CONTEXT_KEYS).agg(
        F.sum("count").alias("context_total")
    )
    frequent = checkpoint(
        join_skewed(
            cooccurrences, token_totals.where(col("uses") >= min_uses), ["token"]
        )
    )
    weighted_ppmi = checkpoint(
        join_skewed(frequent, context_totals, CONTEXT_KEYS)
        .withColumn(
            "value",
            expr(f"sqrt(count) * ln(count / token_total * {total} / context_total)"),
        )
        .where("value > 0")
    )
    norms = weighted_ppmi.groupBy("token").agg(
        expr("sqrt(sum(value * value)) AS length")
    )
    with_norms = join_skewed(weighted_ppmi, norms, ["token"])
    return checkpoint(
        with_norms.selectExpr(
            "token", *CONTEXT_KEYS, "uses", "count", "value / length AS value"
        )
    )
