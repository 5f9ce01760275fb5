"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run buckets the sets by their token at a sampled MinHash position, which two sets share with
probability equal to their similarity. Oversized buckets are split again at about 1 / threshold new
positions, so a similar pair is expected to share a bucket on at least one path. Small buckets are
searched by brute force. Runs are added until the target recall is reached.

The result is a sparse graph that connects all candidate pairs, plus the buckets in which they collided.
The full list of pairs is never materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from memowatch.errors import MemowatchError
from memowatch.llm.arrays import segment_offsets, positions_in_segments
from memowatch.llm.shingle_sets import NUM_MINHASHES
from memowatch.llm.tables import materialize, uniform
from memowatch.operators.graph import merge_trees
from memowatch.operators.skew import join_skewed

# Splitting cannot shrink a bucket of near-duplicates, so prune it first if this fraction is similar to its pivot.
DENSE_BUCKET_FRACTION = 0.125
# A sketch holds one byte of each MinHash value, which is enough to compare two sets.
SET_COLUMNS = ["set_key", "minhashes", "sketch"]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, target recall and tuning parameters for the search."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    """Probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs."""
    bucket_sets: int = 1024
    """Maximum bucket size for brute-force search; larger buckets are split."""
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words >= 1
            and self.bucket_sets >= 2
        ):
            raise MemowatchError(f"cannot search with {self}")

    @property
    def radius(self) -> int:
        """Maximum number of differing MinHash values in a candidate pair. Uses half of the false-negative budget."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        pmf = (
            math.comb(NUM_MINHASHES, n) * p_mismatch**n * p_match ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES)
        )
        return sum(cdf < (1 + self.recall) / 2 for cdf in accumulate(pmf))

    def runs(self, depth: int) -> int:
        """Return the runs needed to stay within the other half of the false-negative budget, for paths up to ``depth``."""
        num_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_miss = 0.0
        for _ in range(depth):
            p_branch_miss = 1 - self.threshold * (1 - p_miss)
            p_miss = p_branch_miss**num_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return math.ceil(math.log((1 - self.recall) / 2, p_miss)) if p_miss else 1


@dataclass(frozen=True)
class CandidateResult:
    """The candidate graph and bucket memberships produced by a search."""

    edges: DataFrame
    """Edges (``a``, ``b``) of a graph that connects the candidate pairs."""
    buckets: DataFrame
    """The ``set_key`` and ``sketch`` of the members of each small bucket, keyed by ``path``."""
    crowds: DataFrame
    """The ``set_key`` of each set within distance ``reach`` of a dense bucket's pivot, keyed by ``pivot_key``."""
    radius: int

    def sides_met(self, assignments_df: DataFrame) -> DataFrame:
        """Return distinct (``set_key``, ``facing``) rows, one for each ``side`` that holds a candidate match of the set.

        ``assignments_df`` is a materialized table of sets with their ``neighbourhood`` and ``side``. Pairs in
        which both sets are ``central`` may be skipped.
        """
        members = self.buckets.join(assignments_df, "set_key").groupBy(
            "path", "neighbourhood"
        )
        grouped_df = members.agg(
            collect_list(struct("set_key", "sketch", "side", "central")).alias(
                "members"
            )
        )
        bucket_sides_df = grouped_df.mapInArrow(
            partial(_find_nearby_sides, radius=self.radius),
            "set_key binary, facing bigint",
        )

        dense_members_df = materialize(
            self.crowds.join(assignments_df, "set_key"), "crowds"
        )
        pivot_sides_df = dense_members_df.selectExpr(
            "pivot_key", "central", "side AS facing"
        ).distinct()
        probe_df = dense_members_df.withColumn(
            "central", expr("explode(IF(central, array(false), array(false, true)))")
        )
        dense_sides_df = join_skewed(
            probe_df, pivot_sides_df, ["pivot_key", "central"]
        ).select("set_key", "facing")
        return bucket_sides_df.union(dense_sides_df).distinct()


def find_candidates(sets_df: DataFrame, search: SearchConfig) -> CandidateResult:
    """Find candidate pairs in ``sets_df``, a materialized table with the ``SET_COLUMNS``."""
    bucket_dfs = []
    edge_dfs = []
    completed_runs = 0
    depth = 3
    while completed_runs < (required_runs := search.runs(depth)):
        runs_df = sets_df.select(
            *SET_COLUMNS,
            explode(sequence(lit(completed_runs), lit(required_runs - 1))).alias(
                "path"
            ),
        )
        depth = max(depth, _split_until_small(runs_df, search, bucket_dfs, edge_dfs))
        completed_runs = required_runs
    members_df = reduce(DataFrame.union, bucket_dfs).join(
        sets_df.select("set_key", "sketch"), "set_key"
    )
    grouped_df = members_df.groupBy("path").agg(
        collect_list(struct("set_key", "sketch")).alias("members")
    )
    grouped_df = materialize(grouped_df, "small-buckets")
    pivot_edges_df = reduce(
        DataFrame.union,
        edge_dfs,
        sets_df.selectExpr("set_key", "set_key AS pivot_key").limit(0),
    )
    bucket_edges_df = grouped_df.mapInArrow(
        partial(_brute_force_edges, radius=search.radius), "a binary, b binary"
    )
    edges_df = materialize(
        bucket_edges_df.union(pivot_edges_df).where("a <> b").distinct(), "likely-links"
    )
    return CandidateResult(
        edges_df,
        grouped_df.select("path", inline("members")),
        pivot_edges_df,
        search.radius,
    )


def _split_until_small(
    df: DataFrame, search: SearchConfig, bucket_dfs: list, edge_dfs: list
) -> int:
    """Split until all buckets are small, appending to ``bucket_dfs`` and ``edge_dfs``. Return the depth reached."""
    for depth in count(1):
        split_df = _split_buckets(df, search).withColumn(
            "draw", xxhash64("path", "set_key")
        )
        sizes_df = split_df.groupBy("path").agg(
            F.count("*").alias("sets"), F.min("draw").alias("pivot")
        )
        sizes_df = materialize(sizes_df.where("sets > 1"), "bucket-sizes")
        small_df = sizes_df.where(f"sets <= {search.bucket_sets}")
        large_df = sizes_df.where(f"sets > {search.bucket_sets}")
        bucket_dfs.append(
            join_skewed(split_df, small_df.select("path"), ["path"]).select(
                "path", "set_key"
            )
        )
        if large_df.isEmpty():
            return depth
        distances_df = _with_pivot_distances(
            join_skewed(split_df, large_df, ["path"]), search
        )
        edge_dfs.append(
            distances_df.where("distance <= reach").select("set_key", "pivot_key")
        )
        df = distances_df.where(f"reach IS NULL OR distance > {search.radius}")


def _split_buckets(df: DataFrame, search: SearchConfig) -> DataFrame:
    """Extend each path with the set's tokens at the MinHash positions sampled for that path."""
    path_seed = xxhash64(lit(search.seed), "path")
    branches = sequence(lit(1), floor(1 / search.threshold + uniform(path_seed)))

    def extend_path(branch):
        branch_hash = xxhash64(path_seed, branch)
        return xxhash64(
            branch_hash, get("minhashes", pmod(branch_hash, NUM_MINHASHES).cast("int"))
        )

    return df.select(
        *SET_COLUMNS, explode(transform(branches, extend_path)).alias("path")
    )


def _with_pivot_distances(df: DataFrame, search: SearchConfig) -> DataFrame:
    """Add each set's Hamming ``distance`` to its bucket's random pivot, and the bucket's ``reach`` if it is dense.

    Sets within the radius of a dense bucket's pivot can be pruned from the bucket. By the triangle inequality,
    all their candidate matches are within ``reach`` of the pivot, so linking those to the pivot preserves recall.
    """
    df = materialize(df, "large-buckets")
    pivots_df = df.where("draw = pivot").selectExpr(
        "path", "set_key AS pivot_key", "sketch AS pivot_sketch"
    )
    joined_df = join_skewed(df, pivots_df, ["path"])
    distance = arrow_udf(_hamming_distances, "bigint")("sketch", "pivot_sketch").alias(
        "distance"
    )
    distances_df = materialize(
        joined_df.select("path", "sets", *SET_COLUMNS, "pivot_key", distance),
        "pivot-distances",
    )
    cores = distances_df.where(f"distance <= {search.radius}").groupBy("path", "sets")
    cores = cores.agg(
        F.count("*").alias("core"), (F.max("distance") + search.radius).alias("reach")
    )
    dense_df = materialize(
        cores.where(f"core >= {DENSE_BUCKET_FRACTION} * sets").select("path", "reach"),
        "dense-buckets",
    )
    return join_skewed(distances_df, dense_df, ["path"], "left")


def _sketches_to_matrix(sketches: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, NUM_MINHASHES)


def _hamming_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        np.count_nonzero(
            _sketches_to_matrix(left) != _sketches_to_matrix(right), axis=1
        )
    )


def _brute_force_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's sets pairwise, skipping connected pairs, and link each set to its union-find root."""
    for batch in batches:
        members = batch["members"].flatten()
        keys = members.field("set_key").dictionary_encode()
        sketches = _sketches_to_matrix(members.field("sketch"))
        nodes = keys.indices.to_numpy()
        roots = np.arange(len(keys.dictionary))
        positions = positions_in_segments(batch["members"].value_lengths().to_numpy())
        rows = np.arange(len(nodes))
        for lag in range(1, positions.max(initial=0) + 1):
            rows = rows[positions[rows] >= lag]
            unconnected = rows[roots[nodes[rows]] != roots[nodes[rows - lag]]]
            matches = unconnected[
                np.count_nonzero(
                    sketches[unconnected] != sketches[unconnected - lag], axis=1
                )
                <= radius
            ]
            roots = merge_trees(roots, nodes[matches], nodes[matches - lag])
        yield pa.record_batch({"a": keys.dictionary, "b": keys.dictionary.take(roots)})


def _find_nearby_sides(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """For each set in a bucket, yield the distinct ``side`` values of the other members within ``radius``."""
    for batch in filter(len, batches):
        members = batch["members"].flatten()
        encoded_pairs = []
        sketches = _sketches_to_matrix(members.field("sketch"))
        sides = members.field("side").to_numpy()
        is_central = members.field("central").to_numpy(zero_copy_only=False)
        stride = sides.max() + 1
        for start, end in pairwise(
            segment_offsets(batch["members"].value_lengths().to_numpy())
        ):
            bucket_sketches = sketches[start:end]
            adjacency = np.zeros((end - start,) * 2, bool)
            for row in np.flatnonzero(~is_central[start:end]):
                adjacency[row] = (
                    np.count_nonzero(bucket_sketches != bucket_sketches[row], axis=1)
                    <= radius
                )
            np.fill_diagonal(adjacency, False)
            set_indices, match_indices = np.nonzero(adjacency | adjacency.T)
            encoded_pairs.append(
                np.unique((start + set_indices) * stride + sides[start + match_indices])
            )
        set_indices, nearby_sides = np.divmod(np.concatenate(encoded_pairs), stride)
        yield pa.record_batch(
            {
                "set_key": members.field("set_key").take(set_indices),
                "facing": nearby_sides,
            }
        )
