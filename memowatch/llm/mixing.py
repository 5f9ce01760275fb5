"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source, and each source's sampling rate is its target divided by its size. A
document is emitted floor(rate) times, plus once more with probability equal to the fractional part. Texts
are never shuffled as long as the table of sources is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    get,
    inline,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
)

from memowatch.functions.text import null_to_empty
from memowatch.llm.tables import join_lookup, materialize, uniform
from memowatch.operators.ordered import (
    SortOrder,
    AggregateSpecs,
    before,
    group_aggregate,
    with_running_aggregates,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = materialize(
        documents.select("source", _source_key().alias("key")).distinct(), "sources"
    )
    numbered = _with_running_source_totals(
        sources, ["key"], {"place": before("sum", "1")}
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 3.0
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` in words, its ``target`` and its sampling ``rate``.

    ``budget`` times the total word count is allocated in proportion to ``weights``. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources by weight.
    Null is treated as a regular source. A source with no words or no positive weight gets a target of zero,
    and multiple weights for the same source are summed.
    """
    sizes = documents.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = sizes.withColumns(
        {"key": _source_key(), "ceiling": col("source_size") * float(max_repeats)}
    )
    sources = materialize(sources.join(source_weights, "key", "left"), "source-sizes")
    target = least(
        "ceiling", coalesce("weight", lit(0)) * _words_per_weight(sources, budget)
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    documents: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each row's ``size`` in words, its source's size, target and rate, and its number of ``copies`` in the mix."""
    lookup = targets.select(_source_key(), "source_size", "target", "rate")
    with_rates = join_lookup(documents, _source_key(), lookup, "left")
    return with_rates.withColumns(
        {
            "size": _word_count(),
            "copies": _sample_copy_count(col("doc_id"), col("text"), seed),
        }
    )


def mix_corpus(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, with each row repeated unchanged as many times as :func:`with_copy_counts` gives.

    Sampling uses a hash of ``seed``, id and text, so it is deterministic and identical rows get the same
    count. Sources missing from ``targets`` are dropped.
    """
    packed = documents.select("source", struct("*").alias("row"))
    with_rates = join_lookup(
        packed, _source_key(), targets.select(_source_key(), "rate"), "inner"
    )
    return with_rates.select(
        inline(
            array_repeat(
                "row", _sample_copy_count(col("row.doc_id"), col("row.text"), seed)
            )
        )
    )


def _sample_copy_count(doc_id: Column, text: Column, seed: int) -> Column:
    rate = coalesce("rate", lit(0.0))
    return floor(rate).cast("int") + (uniform(lit(seed), doc_id, text) < rate % 1).cast(
        "int"
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight after redistributing the excess (water-filling).

    Sources reach their caps in order of cap per weight. Assuming that all sources before a given one are
    capped gives a lower bound, which is exact at the true cutoff, so the result is the largest such bound.
    """
    agg_specs = {
        "words": group_aggregate("sum", "source_size"),
        "weights": group_aggregate("sum", "weight"),
        "full_words": before("sum", "IF(weight > 0, ceiling, 0)"),
        "full_weights": before("sum", "weight"),
    }
    running_totals = _with_running_source_totals(
        sources, [col("ceiling") / col("weight"), "key"], agg_specs
    )
    lower_bound = try_divide(
        budget * col("words") - col("full_words"), col("weights") - col("full_weights")
    )
    return running_totals.agg(F.max(lower_bound)).first()[0] or 0.0


def _with_running_source_totals(
    sources: DataFrame, order: SortOrder, agg_specs: AggregateSpecs
) -> DataFrame:
    return with_running_aggregates(
        sources.withColumn("corpus", lit(0)), ["corpus"], order, agg_specs
    )


def _word_count() -> Column:
    return regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("="), "source"), lit("~"))
