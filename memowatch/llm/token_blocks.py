"""Encode a corpus as rows of compressed word ids, and build the vocabulary that assigns those ids.

Each row holds a *block* of whole documents. Only the distinct words of a block are counted and joined to
the vocabulary, so even the most frequent word contributes at most one row per block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from memowatch.functions.text import null_to_empty
from memowatch.llm.arrays import Words, rebatch_by_size, segment_offsets
from memowatch.llm.tables import materialize, uniform
from memowatch.operators.skew import broadcast_if_small
from memowatch.session import defaults_applied, create_local_dataframe

# Prepended to every document. Serves as the context of its first word and the end token of the previous document.
BOUNDARY_TOKEN_ID = 0
DOCUMENT_SCHEMA = "doc_ids array<bigint>, learn array<boolean>, tokens binary"
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33
# Spark uses a shuffled hash join instead of sorting the words if every vocabulary partition is within this size.
SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers by byte plane, since the high bytes of small ids are zero."""
    width = int(matrix.max(initial=0)).bit_length() // 8 + 1
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, -1)[:, :, :width]
        .transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [bytes(planes.shape[:2])]
    for plane in np.ascontiguousarray(planes).reshape(-1, matrix.shape[1]):
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    num_rows, width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        num_rows, width, -1
    )
    matrix = planes[:, 0].astype(np.int32 if width <= 4 else np.int64)
    for byte_index in range(1, width):
        matrix |= planes[:, byte_index].astype(matrix.dtype) << 8 * byte_index
    return matrix


def tokenise(
    documents: DataFrame, training_filter: Column, block_bytes: int
) -> DataFrame:
    """Tokenize into blocks whose ``tokens`` are 1-based indices into ``words``; ``counts`` covers training rows only."""
    is_training = coalesce(training_filter, lit(False))
    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text"), is_training
    ).toDF("doc_id", "text", "learn")
    schema = f"{DOCUMENT_SCHEMA}, distinct_words int, words array<string>, counts array<bigint>"
    blocks = texts.mapInArrow(
        partial(_tokenise_batches, block_bytes=block_bytes), schema
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )


def number_words(blocks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and a 1-based ``word_id``, assigned by descending count."""
    counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).where("count > 0")
    # Most words tie on count. A fractional tiebreaker lets the sort order them without comparing strings.
    sort_key = col("count") + uniform("word") / 2
    ranked = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(sort_key.desc(), "word")
    )
    ranked = materialize(
        ranked.withColumn("place", monotonically_increasing_id()), "word-counts"
    )
    return renumber_contiguously(ranked, "place")[0].selectExpr(
        "word", "place + 1 AS word_id", "count"
    )


def renumber_contiguously(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Renumber a materialized ``column`` of monotonically increasing ids from 0, in order; also return the row count."""
    rows = rows.withColumn("part", shiftright(column, ROW_BITS))
    partition_sizes = sorted(rows.groupBy("part").count().collect())
    *start_ids, total = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition_id, start_id - (partition_id << ROW_BITS))
        for (partition_id, _), start_id in zip(partition_sizes, start_ids, strict=True)
    ]
    offsets = broadcast_if_small(
        create_local_dataframe(rows.sparkSession, offsets, "part bigint, shift bigint")
    )
    return (
        rows.join(offsets, "part")
        .withColumn(column, col(column) + col("shift"))
        .drop("part", "shift"),
        total,
    )


def dealt_evenly(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group rows by ``number``, an id in ``[0, groups)``, and assign the groups to partitions round-robin.

    With a few large groups, hash partitioning would give some tasks several groups and leave others idle.
    """
    num_partitions = max(
        min(groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    return (
        rows.withColumn("seat", expr(f"int({number})"))
        .repartitionById(num_partitions, "seat")
        .groupBy("seat")
    )


def encode(blocks: DataFrame, vocabulary: DataFrame, unknown_id: int) -> DataFrame:
    """Renumber the blocks from 0 and map ``tokens`` to vocabulary ids, using ``unknown_id`` for out-of-vocabulary words."""

    def remap_tokens(block: pa.Table, block_vocabulary: pa.Table) -> pa.Table:
        id_map = np.full(block["distinct_words"][0].as_py() + 1, unknown_id)
        id_map[BOUNDARY_TOKEN_ID] = BOUNDARY_TOKEN_ID
        id_map[block_vocabulary["place"].to_numpy() + 1] = block_vocabulary[
            "word_id"
        ].to_numpy()
        tokens = pack(id_map[unpack(block["tokens"][0].as_py())])
        return block.select(["block", "doc_ids", "learn"]).append_column(
            "tokens", pa.array([tokens])
        )

    blocks, num_blocks = renumber_contiguously(blocks, "block")
    words = blocks.selectExpr("block AS owner", "posexplode(words) AS (place, word)")
    word_ids = words.join(vocabulary, "word").select("owner", "place", "word_id")
    cogrouped = dealt_evenly(
        blocks.drop("words", "counts"), "block", num_blocks
    ).cogroup(dealt_evenly(word_ids, "owner", num_blocks))
    with defaults_applied(blocks.sparkSession, SHUFFLED_HASH_JOIN_CONF):
        return materialize(
            cogrouped.applyInArrow(remap_tokens, f"block bigint, {DOCUMENT_SCHEMA}"),
            "word-ids",
        )


def windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram starting at each token of a block, padded with boundary tokens past the end of its document."""
    ngrams = np.full((order, len(tokens)), BOUNDARY_TOKEN_ID, tokens.dtype)
    for offset in range(order):
        ngrams[offset, : max(len(tokens) - offset, 0)] = tokens[offset:]
        if offset > 1:
            ngrams[offset, ngrams[offset - 1] == BOUNDARY_TOKEN_ID] = BOUNDARY_TOKEN_ID
    return ngrams


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_single_row(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for block in rebatch_by_size(batches, "text", block_bytes):
        words = Words.of(pc.ascii_lower(block["text"]))
        training_mask = np.repeat(
            block["learn"].to_numpy(zero_copy_only=False), words.lengths
        )
        tokens = np.insert(
            words.sequence + 1, segment_offsets(words.lengths)[:-1], BOUNDARY_TOKEN_ID
        )
        yield pa.record_batch(
            {
                "doc_ids": to_single_row(block["doc_id"]),
                "learn": to_single_row(block["learn"]),
                "tokens": [pack(tokens[None])],
                "distinct_words": pa.array([len(words.distinct)], pa.int32()),
                "words": to_single_row(words.distinct),
                "counts": to_single_row(
                    pa.array(
                        np.bincount(
                            words.sequence[training_mask], minlength=len(words.distinct)
                        )
                    )
                ),
            }
        )
