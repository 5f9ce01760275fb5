"""Fuzzy join on edit distance using a deletion index (Bocek, Hunt and Stiller, 2007).

If two words are within k insertions, deletions or substitutions, then deleting at most k characters from each
makes them equal, and the same holds for their prefixes. Both sides are therefore keyed by their deletion
variants, an equi-join finds the candidates, and the distance is then computed on the full words.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    explode_outer,
    expr,
    length,
    levenshtein,
)

from memowatch.operators.skew import is_broadcastable, join_salted
from memowatch.session import checkpoint

# Indexing only a prefix bounds the number of variants per word (37 for two edits) without losing any matches.
INDEX_PREFIX_LENGTH = 8


def join_by_edit_distance(words: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct (``word``, ``target``) pairs whose ``distance`` is at most the target's ``max_edits``.

    Distances are measured in code points and are case-sensitive. Nulls never match.
    """
    targets = targets.select("target", "max_edits").dropna()
    max_deletions, max_word_length = targets.selectExpr(
        "max(max_edits)", "max(length(target) + max_edits)"
    ).first()
    index = targets.withColumn(
        "variant", explode(_generate_deletion_variants("target", max_deletions or 0))
    )
    index = checkpoint(
        index.where(
            f"least(length(target), {INDEX_PREFIX_LENGTH}) - length(variant) <= max_edits"
        )
    )
    probes = words.where(length("word") <= (max_word_length or 0)).select("word")

    def with_variants(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "variant",
            explode_outer(_generate_deletion_variants("word", max_deletions or 0)),
        )

    if is_broadcastable(index):
        candidates = with_variants(probes).join(broadcast(index), "variant")
    else:
        candidates = join_salted(with_variants(checkpoint(probes)), index, ["variant"])
    distances = candidates.withColumn("distance", levenshtein("word", "target"))
    return (
        distances.where("distance <= max_edits")
        .select("word", "target", "distance")
        .distinct()
    )


def _generate_deletion_variants(column: str, max_deletions: int) -> Column:
    """Return the distinct strings formed by deleting up to ``max_deletions`` characters from a word's prefix."""

    def build_variant_sql(deleted_positions: tuple[int, ...]) -> str:
        segments = pairwise([0, *deleted_positions, INDEX_PREFIX_LENGTH + 1])
        substrings = [
            f"substr({column}, {start + 1}, {end - start - 1})"
            for start, end in segments
            if end - start > 1
        ]
        return f"concat({', '.join(substrings)})"

    positions = range(1, INDEX_PREFIX_LENGTH + 1)
    variants = [
        build_variant_sql(deleted)
        for count in range(max_deletions + 1)
        for deleted in combinations(positions, count)
    ]
    return expr(f"array_distinct(array({', '.join(variants)}))")
