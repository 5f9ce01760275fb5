"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are merged first. The chosen-path search then finds candidate pairs of
distinct sets. Their connected components form neighbourhoods, within which links are verified on the full texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, isnull, struct

from memowatch.llm.arrays import rebatch_by_size
from memowatch.llm.chosen_path import SearchConfig, find_candidates
from memowatch.llm.neighbourhoods import verify_links
from memowatch.llm.shingle_sets import BLOCK_BYTES, NUM_MINHASHES, ShingleSets
from memowatch.llm.tables import (
    sanitize_utf8,
    filter_by_keep_flags,
    row_key,
    materialize,
)
from memowatch.operators.graph import connected_components
from memowatch.operators.skew import broadcast_if_small, join_skewed

DEFAULT_SEARCH_CONFIG = SearchConfig()


def cluster_near_duplicates(
    documents: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for each input row.

    Two rows are linked if their similarity meets the threshold, and ``n_links`` counts the other rows that
    a row is linked to, including exact duplicates. A cluster is a connected component of these links. Its
    ``class_id`` is its smallest ``doc_id`` (nulls last), and that document is marked ``kept``. Words are split
    on whitespace and lower-cased. A text shorter than a shingle matches only texts with the same words, so
    null, empty and blank texts form one cluster.
    """
    return _assign_clusters(documents, search).select(
        "row_key.doc_id", "class_id", "class_size", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row per cluster."""
    return filter_by_keep_flags(documents, _assign_clusters(documents, search))


def _assign_clusters(documents: DataFrame, search: SearchConfig) -> DataFrame:
    texts = documents.select(
        row_key().alias("row_key"), sanitize_utf8("text").alias("text")
    )
    schema = (
        texts.select("row_key").schema.toDDL()
        + ", bytes int, set_key binary, minhashes array<int>, sketch binary"
    )
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, search=search), schema), "sketches"
    )
    sketches = sketches.withColumn(
        "rank", struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    )
    shingle_sets = sketches.groupBy("set_key").agg(
        count("*").alias("copies"),
        F.min("rank").alias("first"),
        F.max("bytes").alias("bytes"),
        *(first(name).alias(name) for name in ("minhashes", "sketch")),
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    candidates = find_candidates(shingle_sets, search)
    neighbourhoods = connected_components(candidates.edges).toDF(
        "set_key", "neighbourhood"
    )
    members = shingle_sets.join(broadcast_if_small(neighbourhoods), "set_key")
    members = members.select(
        "first.row_key", "set_key", "copies", "bytes", "neighbourhood"
    )
    members = join_skewed(
        texts, materialize(members, "neighbourhoods"), ["row_key"]
    ).drop("row_key")
    verified_links = verify_links(
        materialize(members, "neighbour-texts"), candidates, search
    )

    return join_skewed(
        sketches, _summarize_clusters(shingle_sets, verified_links), ["set_key"], "left"
    ).selectExpr(
        "row_key",
        "coalesce(leader, rank).row_key.doc_id AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader = rank, true) AS kept",
    )


def _summarize_clusters(
    shingle_sets: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Return ``leader``, ``class_size`` and ``n_links`` for each shingle set in a cluster of two or more documents."""
    components = connected_components(
        verified_links.where("set_key <> root").selectExpr("set_key AS a", "root AS b")
    )
    link_counts = verified_links.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = (
        shingle_sets.join(link_counts, "set_key", "left")
        .join(components.toDF("set_key", "component"), "set_key", "left")
        .selectExpr(
            "set_key",
            "copies",
            "first",
            "coalesce(component, set_key) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    linked_sets = materialize(linked_sets, "linked-sets")
    summary = linked_sets.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered_sets = join_skewed(
        linked_sets, materialize(summary, "classes"), ["component"]
    )
    return clustered_sets.select("set_key", "leader", "class_size", "n_links")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        shingle_sets = ShingleSets.of(batch["text"], search.shingle_words)
        minhashes = shingle_sets.minhashes(search.seed)
        offsets = np.arange(0, minhashes.size + 1, NUM_MINHASHES, dtype=np.int32)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "bytes": pc.binary_length(batch["text"]),
                "set_key": shingle_sets.fingerprints(),
                "minhashes": pa.ListArray.from_arrays(
                    offsets, minhashes.ravel().view(np.int32)
                ),
                "sketch": [row.tobytes() for row in (minhashes >> 4).astype(np.uint8)],
            }
        )
