"""Detect benchmark items contained in documents, regardless of document length.

Jaccard similarity approaches zero for a short item in a long text, so the search uses containment:
the fraction of an item's shingles that occur in a document. As in LSH Ensemble (Zhu et al., VLDB 2016),
sets are partitioned by size, here in powers of two, and each partition has its own signature depth.
Signatures are bottom-k MinHash, the smallest hashes of a set's shingles:

- An item's signature is longer than the number of missing shingles allowed for any item in its partition,
  so a document that contains the item shares part of the signature. There are no false negatives.
- A document's signature includes all hashes up to the largest signature value of the items that fit
  into its partition.

Pairs whose signatures share enough values are then verified on the actual shingles. An item with fewer words
than a shingle becomes a single shingle of its own width, and each distinct width has its own partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from memowatch.errors import MemowatchError
from memowatch.functions.text import null_to_empty
from memowatch.llm.tables import join_lookup, row_key, materialize
from memowatch.operators.skew import is_broadcastable, join_salted, join_skewed

ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the blocks of Han characters.
UNSPACED_SCRIPT_CHARS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
WORD_PATTERN = (
    f"[a-z[{ALPHANUMERIC_CHARS}&&[^{UNSPACED_SCRIPT_CHARS}]]]+|[{ALPHANUMERIC_CHARS}]"
)
# Number of signature values a pair must share, so that a single common phrase does not produce a candidate.
MIN_SHARED_MINHASHES = 3
SIZE_PARTITIONS = 32
# Size, in 64-bit words, of the Bloom filter used as a prefilter when the index is too large to broadcast.
BLOOM_FILTER_WORDS = 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the (document, item) pairs where the document has at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and their ratio, ``containment``. Words are lowercased runs of letters and digits;
    in scripts without spaces each character is a word. An item shorter than a shingle matches wherever its
    words occur consecutively, so exclude items that consist only of common words. A text without words matches
    nothing, and an empty benchmark produces no matches. Duplicate rows are reported once; rows with a shared or
    null id are each evaluated on their own text.
    """
    matches_df = _find_matches(documents, benchmark, shingle_words, threshold)
    return matches_df.selectExpr(
        "document.doc_id",
        "item.item_id",
        "item_shingles",
        "shared_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, in which :func:`find_contamination` finds no benchmark item."""
    contaminated_df = (
        _find_matches(documents, benchmark, shingle_words, threshold)
        .select("document")
        .distinct()
    )
    return join_lookup(
        documents, row_key(), materialize(contaminated_df, "contaminated"), "left_anti"
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise MemowatchError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts_df = documents.select(row_key().alias("document"), "text")
    items_df = materialize(
        _sketch_benchmark_items(benchmark, shingle_words, threshold), "benchmark-items"
    )
    candidates_df = materialize(
        _find_candidate_pairs(texts_df, items_df), "containment-candidates"
    )
    return _verify_candidates(candidates_df, texts_df, items_df)


def _sketch_benchmark_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def min_overlap(size: Column) -> Column:
        return ceil(F.round(size * threshold, 9))

    size = col("item_shingles")
    max_size = F.pow(2.0, _size_partition(size))
    signature_length = (max_size - min_overlap(max_size) + MIN_SHARED_MINHASHES).cast(
        "int"
    )
    items_df = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("width", least(_apply_to_words(F.size), lit(shingle_words)))
    )
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    return (
        items_df.where("width > 0")
        .withColumn("shingles", _distinct_shingles())
        .withColumn("item_shingles", F.size("shingles").cast("long"))
        .select(
            struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
            "width",
            "shingles",
            size,
            min_overlap(size).alias("needed"),
            F.slice(sort_array(array_distinct(hashes)), 1, signature_length).alias(
                "signature"
            ),
        )
    )


def _find_candidate_pairs(texts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the (``document``, ``item``) pairs that pass the signature filter, with the item's shingle ``width``."""
    index_df = items_df.select(
        "item",
        "width",
        _size_partition(col("needed")).alias("fits_from"),
        (F.size("signature") - col("item_shingles") + col("needed")).alias(
            "values_needed"
        ),
        explode("signature").alias("minhash"),
    )
    signatures_df = _compute_signatures(texts_df, index_df)
    if is_broadcastable(index_df):
        hits_df = signatures_df.join(broadcast(index_df), "minhash")
    else:
        hits_df = join_salted(
            materialize(
                _apply_bloom_filter(signatures_df, index_df).distinct(), "likely-hits"
            ),
            index_df,
            ["minhash"],
        )
    return (
        hits_df.where("partition >= fits_from")
        .groupBy("document", "item", "width", "values_needed")
        .count()
        .where("count >= values_needed")
        .select("document", "item", "width")
    )


def _compute_signatures(texts_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each ``document``'s ``minhash`` values for every shingle width in the index, with its size ``partition``."""
    max_hashes = index_df.groupBy("width", "fits_from").max("minhash").collect()
    widths = sorted({row.width for row in max_hashes}) or [1]
    hash_cutoffs = [
        max(
            (
                value
                for item_width, min_partition, value in max_hashes
                if item_width == width and min_partition <= partition
            ),
            default="NULL",
        )
        for width in widths
        for partition in range(SIZE_PARTITIONS)
    ]

    def hash_shingles(words: Column, width: int) -> Column:
        starts = _shingle_starts(words, lit(width))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + offset) for offset in range(width))
            ),
        )

    hashes_by_width = _apply_to_words(
        lambda words: array(*(hash_shingles(words, width) for width in widths))
    )
    # Use outer explodes: with an inner one, Spark would shingle every text again to filter out empty arrays.
    return (
        texts_df.select(
            "document", posexplode_outer(hashes_by_width).alias("width_no", "hashes")
        )
        .withColumn("partition", _size_partition(F.size("hashes")))
        .select(
            "document",
            "width_no",
            "partition",
            explode_outer("hashes").alias("minhash"),
        )
        .where(
            f"minhash <= array({', '.join(map(str, hash_cutoffs))})[width_no * {SIZE_PARTITIONS} + partition]"
        )
        .drop("width_no")
    )


def _apply_bloom_filter(signatures_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Keep rows whose ``minhash`` may be in the index, using a Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows."""
    word_index = pmod("minhash", BLOOM_FILTER_WORDS).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(minhash, {shift}) & 63))"
            for shift in (24, 30, 36)
        )
    )
    bloom_filter_df = index_df.groupBy(word_index).agg(bit_or(bitmask).alias("filled"))
    probed_df = signatures_df.select("*", word_index).join(
        broadcast(bloom_filter_df), "word"
    )
    return probed_df.where(bitmask.bitwiseAND(col("filled")) == bitmask).select(
        signatures_df.columns
    )


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Keep the candidate pairs with enough shared shingles, comparing shingle text rather than hashes."""
    item_shingles_df = items_df.select(
        "item", "item_shingles", "needed", explode("shingles").alias("shingle")
    )
    candidate_texts_df = join_skewed(
        texts_df, candidates_df.select("document", "width").distinct(), ["document"]
    )
    doc_shingles_df = candidate_texts_df.select(
        "document", explode(_distinct_shingles()).alias("shingle")
    )
    if is_broadcastable(lookup_df := item_shingles_df.select("shingle").distinct()):
        doc_shingles_df = doc_shingles_df.join(
            broadcast(lookup_df), "shingle", "left_semi"
        )
    return (
        join_skewed(candidates_df, item_shingles_df, ["item"])
        .join(doc_shingles_df.distinct(), ["document", "shingle"], "left_semi")
        .groupBy("document", "item", "item_shingles", "needed")
        .agg(count("*").alias("shared_shingles"))
        .where("shared_shingles >= needed")
    )


def _size_partition(size: Column) -> Column:
    """Return the smallest n with ``2**n >= size``. The result is non-nullable, so Spark infers no filter from it."""
    return coalesce(when(size > 1, length(F.bin(size - 1))), lit(0))


def _distinct_shingles() -> Column:
    """Return the distinct shingles of ``width`` consecutive words in ``text``."""

    def build_shingles(words: Column) -> Column:
        # Look up words by index, since slicing would copy the whole array for every shingle.
        def build_shingle(start: Column) -> Column:
            positions = sequence(start, start + col("width") - 1)
            return array_join(
                transform(positions, lambda position: get(words, position)), " "
            )

        return transform(_shingle_starts(words, col("width")), build_shingle)

    return array_distinct(_apply_to_words(build_shingles))


def _shingle_starts(words: Column, width: Column) -> Column:
    return F.slice(
        sequence(lit(0), F.size(words)), 1, greatest(F.size(words) - width + 1, lit(0))
    )


def _apply_to_words(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the words of ``text``, bound as a lambda argument so that they are extracted only once."""
    return transform(
        array(regexp_extract_all(lower(null_to_empty("text")), lit(WORD_PATTERN), 0)),
        func,
    )[0]
