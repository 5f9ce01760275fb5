"""Verify exact similarity links within *neighbourhoods*: groups of candidate near-duplicate shingle sets.

Sets are compared in tiles of bounded size, which return link counts and a spanning forest, so pairs are never
materialized as rows. A small neighbourhood fits in one tile. A large one often consists of many edits of one
text, so it is first compared to its *core*, the shingles present in most of its sets. Sets close to the core are
*central*: any two of them provably meet the threshold, so their links are counted without comparing them.
For the remaining links, the sets are hash-partitioned into buckets (the ``side`` column), and each tile covers
a pair of buckets. A set is replicated only to the tiles for buckets in which the search found a candidate
match for it. A chain of revisions therefore needs only a few tiles per set, regardless of its length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, least, lit, struct

from memowatch.functions.fragments import aggregate
from memowatch.llm.arrays import rebatch_by_size, segment_offsets
from memowatch.llm.chosen_path import CandidateResult, SearchConfig
from memowatch.llm.shingle_sets import BLOCK_BYTES, ShingleSets
from memowatch.llm.tables import materialize
from memowatch.operators.graph import merge_trees
from memowatch.operators.ordered import top_n_per_group
from memowatch.operators.skew import join_skewed

TILE_SIDE_BYTES = 4 * 2**20
# Number of sets sampled to estimate a core. Any core gives exact results; a better one only saves comparisons.
CORE_SAMPLE_SIZE = 9
GROUP_KEYS = ["neighbourhood"]
MEMBER_COLUMNS = ["set_key", "copies", "side", "facing", "text"]


def verify_links(
    members: DataFrame, candidates: CandidateResult, search: SearchConfig
) -> DataFrame:
    """Verify the links within each neighbourhood and return rows of ``set_key``, ``links`` and ``root``.

    ``members`` is a materialized table with ``neighbourhood``, ``set_key``, the set's number of ``copies``, and a
    ``text`` with its size in ``bytes``. A set's ``links`` sum to the number of similar documents in other sets.
    The edges from sets to their roots have the same connected components as those links.
    """
    bucket_fraction = least(
        greatest(col("bytes") / TILE_SIDE_BYTES, lit(1 / search.bucket_sets)), lit(1)
    )
    members = members.withColumn("share", bucket_fraction)
    large_groups = materialize(
        aggregate(members, GROUP_KEYS, {"sides": "sum(share)"})
        .where("sides > 1")
        .select(GROUP_KEYS),
        "large-groups",
    )
    small_group_members = join_skewed(
        members, large_groups, GROUP_KEYS, "left_anti"
    ).selectExpr("*", "0L AS side", "0L AS facing")
    if large_groups.isEmpty():
        return materialize(_compared(small_group_members, search), "links")

    classified = _compare_to_cores(
        join_skewed(members, large_groups, GROUP_KEYS), search
    )
    agg_specs = {
        "outer_sides": "ceil(sum(IF(central, 0, share)))",
        "central_sides": "ceil(sum(IF(central, share, 0)))",
        "central_copies": "sum(IF(central, copies, 0))",
        "root": "min(IF(central, set_key, NULL))",
    }
    with_totals = join_skewed(
        classified,
        materialize(aggregate(classified, GROUP_KEYS, agg_specs), "group-totals"),
        GROUP_KEYS,
    )
    central_links = with_totals.where("central").selectExpr(
        "set_key", "root", "central_copies - copies AS links"
    )
    bucket_expr = "IF(central, outer_sides + pmod(hash(set_key), central_sides), pmod(hash(set_key), outer_sides)) AS side"
    buckets = materialize(
        with_totals.where("outer_sides > 0").selectExpr(
            *GROUP_KEYS, "set_key", "central", bucket_expr
        ),
        "sides",
    )
    tile_members = small_group_members
    if not buckets.isEmpty():
        tile_assignments = candidates.sides_met(buckets).join(
            buckets.select("set_key", "side"), "set_key"
        )
        tile_members = small_group_members.unionByName(
            classified.drop("central").join(tile_assignments, "set_key")
        )
    return materialize(
        _compared(tile_members, search).union(central_links.where("links > 0")), "links"
    )


def _compare_to_cores(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per set, with a ``central`` flag for sets close to their neighbourhood's core.

    Two sets A and B share at least |A and core| + |B and core| - |core| shingles, and need
    (|A| + |B|) * threshold / (1 + threshold) to be linked. A central set satisfies its own half of that inequality.
    """

    def estimate_core(sample: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(
            sample["text"].combine_chunks(), search.shingle_words
        )
        shingles, counts = np.unique(shingle_sets.hashes, return_counts=True)
        return sample.select(GROUP_KEYS)[:1].append_column(
            "core", pa.array([shingles[2 * counts > len(sample)].tobytes()])
        )

    def is_central(shingles: np.ndarray, core: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, core, assume_unique=True))
        return (
            overlap - len(core) / 2
            > len(shingles) * search.threshold / (1 + search.threshold) + 1e-6
        )

    def flag_central_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
            cores = (np.frombuffer(value.as_py(), np.uint64) for value in batch["core"])
            central_flags = map(
                is_central, ShingleSets.of(batch["text"], search.shingle_words), cores
            )
            yield batch.drop_columns("core").append_column(
                "central", pa.array(central_flags, pa.bool_())
            )

    samples = top_n_per_group(
        members.select(*GROUP_KEYS, "set_key", "text"),
        GROUP_KEYS,
        ["set_key"],
        CORE_SAMPLE_SIZE,
        "voter",
    )
    cores = materialize(
        samples.groupBy(GROUP_KEYS).applyInArrow(
            estimate_core, "neighbourhood binary, core binary"
        ),
        "cores",
    )
    schema = members.schema.toDDL() + ", central boolean"
    return materialize(
        join_skewed(members, cores, GROUP_KEYS)
        .mapInArrow(flag_central_sets, schema)
        .distinct(),
        "measured-sets",
    )


def _compared(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Compare each set with the sets whose bucket (``side``) equals its target bucket (``facing``)."""
    tiles = members.groupBy(
        *GROUP_KEYS, least("side", "facing"), greatest("side", "facing")
    )
    tiles = tiles.agg(
        collect_set(struct(*MEMBER_COLUMNS)).alias("members"),
        F.sum("bytes").alias("bytes"),
    )
    schema = "set_key binary, root binary, links bigint"
    return tiles.select("members", "bytes").mapInArrow(
        partial(_compare_members, search=search), schema
    )


def _compare_members(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "bytes", BLOCK_BYTES):
        members, tile_sizes = (
            batch["members"].flatten(),
            batch["members"].value_lengths().to_numpy(),
        )
        copies, buckets, target_buckets = (
            members.field(name).to_numpy() for name in ("copies", "side", "facing")
        )
        link_counts = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        tiles = ShingleSets.of(members.field("text"), search.shingle_words).split(
            tile_sizes
        )
        for start, shingle_sets in zip(
            segment_offsets(tile_sizes), tiles, strict=False
        ):
            tile = slice(start, start + len(shingle_sets.sizes))
            adjacency = shingle_sets.similar(search.threshold) & (
                target_buckets[tile, None] == buckets[tile]
            )
            link_counts[tile] = adjacency @ copies[tile]
            roots[tile] = start + merge_trees(
                np.arange(len(adjacency)), *np.nonzero(np.triu(adjacency))
            )
        set_keys = members.field("set_key")
        yield pa.record_batch(
            {"set_key": set_keys, "root": set_keys.take(roots), "links": link_counts}
        ).filter(link_counts > 0)
