"""Exact deduplication using content-defined chunking.

Texts are split at boundaries chosen by a rolling hash of their bytes, and each chunk is identified by a digest.
Distinct chunks are shuffled once and compared byte for byte to rule out hash collisions. After that, each
text is represented by its *recipe*, the ordered digests of its chunks, at about 1% of its size. Equal
recipes imply equal texts, so the text is never shuffled again.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from memowatch.functions.text import null_to_empty
from memowatch.llm.arrays import rebatch_by_size, segment_offsets
from memowatch.llm.tables import filter_by_keep_flags, row_key, materialize
from memowatch.operators.skew import join_skewed

BLOCK_BYTES = 2**20
WINDOW_BYTES = 16
SHORTEST_CHUNK = 512
BYTES_BETWEEN_CUTS = 1024
LONGEST_CHUNK = 8192
PARTS_SCHEMA = "recipe binary, text_sha256 string, name binary, content binary"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared and hashed after ASCII lowercasing. In each group of duplicates exactly one row
    is kept, one with the largest ``doc_id``; null ids sort lowest.
    """
    return _group_duplicates(documents).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return filter_by_keep_flags(documents, _group_duplicates(documents))


def build_chunk_recipes(
    documents: DataFrame, digest_size: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct chunks (``name``, ``content``) and each row's ``row_key``, ``recipe`` and ``text_sha256``.

    A single chunking pass produces both. The recipes are materialized with a unique ``row_no``; for chunks, only
    the digest (``name``) is materialized. On a hash collision, all chunks are rehashed with a new salt.
    """
    texts_df = documents.select(
        row_key().alias("row_key"), null_to_empty("text").alias("text")
    )
    schema = f"{texts_df.select('row_key').schema.toNullable().toDDL()}, {PARTS_SCHEMA}"
    for salt in count():
        hash_func = partial(
            hashlib.blake2b, digest_size=digest_size, salt=salt.to_bytes(8)
        )
        parts_df = texts_df.mapInArrow(partial(_chunk_batches, name=hash_func), schema)
        deduped_df = materialize(
            _deduplicate_chunks(parts_df).withColumn(
                "row_no", monotonically_increasing_id()
            ),
            "recipes",
        )
        if (
            deduped_df.where("name IS NOT NULL")
            .groupBy("name")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return parts_df.select(
                "name", "content"
            ).dropna().distinct(), deduped_df.where("name IS NULL").drop("name")


def _deduplicate_chunks(parts_df: DataFrame) -> DataFrame:
    """Return every recipe row, plus one digest row for each distinct chunk.

    Duplicate recipe rows are shuffled as one count per input partition, so a heavily duplicated row stays
    spread across tasks instead of causing skew.
    """
    is_recipe = isnull("name")
    parts_df = parts_df.withColumn("task", when(is_recipe, spark_partition_id()))
    counts_df = parts_df.groupBy(parts_df.columns).count()
    repeats = array_repeat(
        lit(True), when(is_recipe, col("count")).otherwise(1).cast("int")
    )
    return counts_df.withColumn("repeat", explode(repeats)).select(
        "row_key", "recipe", "text_sha256", "name"
    )


def _group_duplicates(documents: DataFrame) -> DataFrame:
    _, recipes_df = build_chunk_recipes(documents)
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max(struct("row_key.doc_id", "row_no")).alias("keeper"),
        F.count("*").alias("rows"),
    )
    return join_skewed(
        recipes_df,
        materialize(groups_df.where("rows > 1"), "repeated-recipes"),
        ["recipe"],
        "left",
    ).selectExpr(
        "row_key",
        "IF(rows > 1, keeper.doc_id, row_key.doc_id) AS keep_id",
        "coalesce(rows, 1) AS group_size",
        "coalesce(keeper.row_no = row_no, true) AS kept",
        "text_sha256",
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], name: partial
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one recipe row per text and one row per distinct chunk, hashed with ``name``.

    Columns that belong to the other row type are null.
    """
    for block in rebatch_by_size(batches, "text", BLOCK_BYTES):
        chunked_texts = list(_cut(block["text"]))
        digests = {
            chunk: name(chunk).digest()
            for chunk in dict.fromkeys(chain.from_iterable(chunked_texts))
        }
        recipe_columns = {
            "row_key": block["row_key"],
            "recipe": [b"".join(map(digests.get, chunks)) for chunks in chunked_texts],
            "text_sha256": [
                hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in chunked_texts
            ],
        }
        chunk_columns = {
            "name": pa.array(digests.values(), pa.binary()),
            "content": pa.array(digests, pa.binary()),
        }
        combined = pa.concat_tables(
            [pa.table(recipe_columns), pa.table(chunk_columns)],
            promote_options="default",
        )
        yield from combined.combine_chunks().to_batches()


def _cut(texts: pa.StringArray) -> Iterator[list[bytes]]:
    """Yield the content-defined chunks of each ASCII-lowercased text.

    The minimum chunk size exceeds the hash window, so adjacent texts do not affect chunk boundaries.
    """
    contents = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    data = b"".join(contents)
    boundaries = [
        offset
        for start in range(0, len(data), BLOCK_BYTES)
        for offset in _find_candidate_boundaries(data, start)
    ] + [len(data)]
    for start, end in pairwise(
        segment_offsets([len(content) for content in contents]).tolist()
    ):
        chunks = []
        while start < end:
            chunk_end = min(
                boundaries[bisect_left(boundaries, min(start + SHORTEST_CHUNK, end))],
                start + LONGEST_CHUNK,
                end,
            )
            chunks.append(data[start:chunk_end])
            start = chunk_end
        yield chunks


def _find_candidate_boundaries(data: bytes, start: int) -> list[int]:
    """Return the end offsets of the windows that start in one block of ``data`` and hash below the boundary threshold."""
    num_windows = min(BLOCK_BYTES, len(data) - start - WINDOW_BYTES + 1)
    if num_windows <= 0:
        return []
    uint64_view = np.ndarray(num_windows + 8, "<u8", data, offset=start, strides=1)
    hashes = uint64_view[:-8] * np.uint64(0xBF58476D1CE4E5B9) + uint64_view[
        8:
    ] * np.uint64(0x94D049BB133111EB)
    return (
        np.flatnonzero(hashes < 2**64 // BYTES_BETWEEN_CUTS) + start + WINDOW_BYTES
    ).tolist()
