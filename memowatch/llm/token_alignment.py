"""Align two tokenizers on a corpus to transfer embeddings, logits or token labels between them.

A text is split into *groups* at the byte offsets where both an A token and a B token end. The last token
on each side of a group forms a *link*. Many groups are one-to-one: a single token per side, with identical
bytes. These are found with one array lookup in the identity map, and each task counts them in a vector
indexed by A token id. Only the remaining *irregular* links are shuffled as id pairs, after map-side aggregation.

In every link, one token is a suffix of the other. The number of distinct pairs is therefore bounded by the
suffixes of the two vocabularies regardless of corpus size, so the pair table can always be sent to every task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    try_validate_utf8,
)

from memowatch.llm.arrays import (
    rebatch_by_size,
    segment_offsets,
    positions_in_segments,
    segment_sums,
)
from memowatch.llm.byte_tokenizers import TokenizerPair
from memowatch.llm.tables import materialize

# Large text blocks amortize the cost of encoding repeated words; small id blocks fit in the CPU cache.
TEXT_BLOCK_BYTES = 8 * 2**20
ID_BLOCK_BYTES = 2**19
ALIGNMENT_METRICS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def encode_both(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each text, prefixed with a space, and materialize ``doc_id`` with the packed ``a_ids`` and ``b_ids``.

    Both id lists are empty if the text is null, empty or invalid UTF-8, or if either tokenizer alters its bytes.
    Duplicate rows and null document ids are preserved. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id", coalesce(try_validate_utf8("text"), lit("")).alias("text")
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pair.encoder()
        for block in rebatch_by_size(batches, "text", TEXT_BLOCK_BYTES):
            yield pa.record_batch(
                [block["doc_id"], *encode(block["text"])], ["doc_id", "a_ids", "b_ids"]
            )

    return materialize(
        texts.mapInArrow(
            encode_blocks, _schema_with_doc_id(texts, "a_ids binary, b_ids binary")
        ),
        "token-ids",
    )


def build_token_groups(encoded: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per alignment group in the output of :func:`encode_both`, with its ``a_ids`` and ``b_ids``.

    ``group_no`` is zero-based. ``start`` and ``end`` are byte offsets, with the prefixed space at byte 0.
    """

    def explode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_alignment_groups(batches, pair):
            boundaries = np.concatenate([[0], groups.ends])
            text_starts = np.repeat(
                boundaries[segment_offsets(groups.per_text)[:-1]], groups.per_text
            )
            yield pa.record_batch(
                {
                    "doc_id": groups.doc_ids.take(
                        np.repeat(np.arange(len(groups.doc_ids)), groups.per_text)
                    ),
                    "group_no": positions_in_segments(groups.per_text),
                    "start": boundaries[:-1] - text_starts,
                    "end": boundaries[1:] - text_starts,
                    "a_ids": groups.a.by_group(),
                    "b_ids": groups.b.by_group(),
                }
            )

    columns_ddl = (
        "group_no bigint, start bigint, end bigint, a_ids array<int>, b_ids array<int>"
    )
    return encoded.mapInArrow(explode_groups, _schema_with_doc_id(encoded, columns_ddl))


def count_token_links(encoded: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the ``links`` for each linked (``a_id``, ``b_id``) pair across the corpus.

    ``same_bytes`` flags pairs in the identity map. ``is_best`` flags the most frequent pair for each B id,
    including ties; these pairs define the mapping from B's vocabulary to A's.
    """
    schema = "one_to_one array<bigint>, irregular array<struct<a_id: int, b_id: int, links: bigint>>"
    partial_counts = materialize(
        encoded.mapInArrow(partial(_count_partition_links, pair=pair), schema),
        "link-counts",
    )
    by_a_id = (
        partial_counts.select(posexplode("one_to_one").alias("a_id", "links"))
        .where("links > 0")
        .groupBy("a_id")
    )
    identity_map = pair.same_bytes.astype(np.int32)
    matching_b_id = arrow_udf(lambda a_ids: pa.array(identity_map).take(a_ids), "int")(
        "a_id"
    ).alias("b_id")
    one_to_one = by_a_id.agg(F.sum("links").alias("links")).select(
        "a_id", matching_b_id, "links", lit(True)
    )
    irregular = (
        partial_counts.select(inline("irregular"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("links"), lit(False))
    )
    counts = one_to_one.union(irregular).toDF("a_id", "b_id", "links", "same_bytes")
    return counts.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def align_documents(
    encoded: DataFrame, link_counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Return each document's alignment, with link frequency metrics from the output of :func:`count_token_links`.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count A tokens,
    B tokens, groups and links. ``n_best`` counts links flagged ``is_best``, and ``count_sum`` sums all links' corpus counts.
    Pairs missing from ``link_counts`` count as 0. A text without ids gets zero metrics and an empty ``groups`` string.
    """
    table = link_counts.select("a_id", "b_id", "links", "is_best").toArrow()
    a_ids, b_ids, *stats = (
        column.to_numpy().astype(np.int64) for column in table.columns
    )
    stats = np.stack(stats)
    is_same = pair.same_bytes[a_ids] == b_ids
    keys, order = np.unique((a_ids * len(pair.b) + b_ids)[~is_same], return_index=True)
    # Lookup layout: one-to-one pairs indexed by A id, then irregular pairs, then a zero entry for unknown pairs.
    lookup = np.zeros((2, len(pair.a) + len(keys) + 1), np.int64)
    lookup[:, a_ids[is_same]], lookup[:, len(pair.a) : -1] = (
        stats[:, is_same],
        stats[:, ~is_same][:, order],
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(keys)
        labels = pa.array(
            [
                f"{id_}{delimiter}"
                for id_ in range(max(len(pair.a), len(pair.b)))
                for delimiter in ",|;"
            ]
        )
        for groups in _iter_alignment_groups(batches, pair):
            lookup_indices, key_indices = groups.a.linked, index.get_indexer(
                groups.irregular_keys
            )
            lookup_indices[~groups.is_one_to_one] = np.where(
                key_indices < 0, -1, len(pair.a) + key_indices
            )
            count_sum, n_best = (
                segment_sums(values[lookup_indices], groups.per_text)
                for values in lookup
            )
            metrics = [
                groups.a.per_text,
                groups.b.per_text,
                groups.per_text,
                groups.per_text,
                n_best,
                count_sum,
            ]
            yield pa.record_batch(
                [groups.doc_ids, *metrics, _format_groups(groups, labels)],
                ["doc_id", *ALIGNMENT_METRICS, "groups"],
            )

    columns_ddl = ", ".join(
        [*(f"{name} bigint" for name in ALIGNMENT_METRICS), "groups string"]
    )
    return encoded.mapInArrow(align_batches, _schema_with_doc_id(encoded, columns_ddl))


@dataclass(frozen=True)
class _TokenizedBlock:
    """The output of one tokenizer for a block of texts."""

    ids: np.ndarray
    per_text: np.ndarray
    lasts: np.ndarray
    """Index of the last token in each group."""

    @property
    def linked(self) -> np.ndarray:
        return self.ids[self.lasts]

    @property
    def per_group(self) -> np.ndarray:
        return np.diff(self.lasts, prepend=-1)

    def by_group(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            segment_offsets(self.per_group), self.ids.astype(np.int32)
        )


@dataclass(frozen=True)
class _AlignmentGroups:
    """The alignment groups for a block of texts, in order."""

    doc_ids: pa.Array
    a: _TokenizedBlock
    b: _TokenizedBlock
    ends: np.ndarray
    """End byte offset of each group, relative to the start of the block."""
    per_text: np.ndarray
    is_one_to_one: np.ndarray
    irregular_keys: np.ndarray
    """Links that are not one-to-one, encoded as ``a_id * b_vocabulary_size + b_id``."""


def _iter_alignment_groups(
    batches: Iterator[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[_AlignmentGroups]:
    for block in rebatch_by_size(batches, "a_ids", ID_BLOCK_BYTES):
        (a_ids, a_counts), (b_ids, b_counts) = pair.a.unpack(
            block["a_ids"]
        ), pair.b.unpack(block["b_ids"])
        a_ends = pair.a.byte_ends(a_ids)
        b_ends = pair.b.byte_ends(b_ids)
        a = _TokenizedBlock(a_ids, a_counts, _find_shared_boundaries(a_ends, b_ends))
        b = _TokenizedBlock(b_ids, b_counts, _find_shared_boundaries(b_ends, a_ends))
        groups_per_text = np.diff(np.searchsorted(a.lasts, segment_offsets(a_counts)))
        a_linked, b_linked = a.linked, b.linked
        is_one_to_one = pair.same_bytes[a_linked] == b_linked
        irregular_keys = (a_linked * len(pair.b) + b_linked)[~is_one_to_one]
        yield _AlignmentGroups(
            block["doc_id"],
            a,
            b,
            a_ends[a.lasts],
            groups_per_text,
            is_one_to_one,
            irregular_keys,
        )


def _find_shared_boundaries(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Return the indices of the ``ends`` that also occur in ``other_ends``. Both must have the same final offset."""
    is_end = np.zeros(ends[-1] + 1 if len(ends) else 0, bool)
    is_end[other_ends] = True
    return np.flatnonzero(is_end[ends])


def _count_partition_links(
    batches: Iterator[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    """Aggregate the link counts of a partition into a single row."""
    one_to_one, irregular = np.zeros(len(pair.a), np.int64), pd.Series(
        [], pd.Index([], np.int64), np.int64
    )
    for groups in _iter_alignment_groups(batches, pair):
        one_to_one += np.bincount(
            groups.a.linked[groups.is_one_to_one], minlength=len(pair.a)
        )
        irregular = (
            pd.concat([irregular, pd.Series(1, groups.irregular_keys)])
            .groupby(level=0, sort=False)
            .sum()
        )
    a_ids, b_ids = (
        ids.astype(np.int32)
        for ids in np.divmod(irregular.index.to_numpy(), len(pair.b))
    )
    pairs = pa.StructArray.from_arrays(
        [a_ids, b_ids, irregular.to_numpy()], ["a_id", "b_id", "links"]
    )
    yield pa.record_batch(
        {
            "one_to_one": [one_to_one],
            "irregular": pa.ListArray.from_arrays([0, len(pairs)], pairs),
        }
    )


def _format_groups(groups: _AlignmentGroups, labels: pa.StringArray) -> pa.StringArray:
    """Format each text's groups as a string. ``labels`` has three entries per id, ending in ``,``, ``|`` and ``;``."""
    run_lengths = np.column_stack([groups.a.per_group, groups.b.per_group]).ravel()
    is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    interleaved = np.empty(len(is_a), np.int64)
    for side, mask, delimiter_offset in ((groups.a, is_a, 1), (groups.b, ~is_a, 2)):
        label_indices = 3 * side.ids
        label_indices[side.lasts] += delimiter_offset
        interleaved[np.flatnonzero(mask)] = label_indices
    labels_per_text = pa.ListArray.from_arrays(
        segment_offsets(groups.a.per_text + groups.b.per_text), labels.take(interleaved)
    )
    return pc.ascii_rtrim(pc.binary_join(labels_per_text, ""), ";")


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"
