"""Account graph algorithms: connected components of hostile contact and proximity to confirmed senders."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, min_by

from memowatch.columns import PAIR_KEYS
from memowatch.operators.prepare import exclude_self_payments
from memowatch.operators.skew import broadcast_if_small, join_skewed
from memowatch.session import checkpoint, max_group_rows

MAX_EDGES_PER_CHUNK = 2_000_000
STEPS_PER_CHECKPOINT = 5


def merge_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add ``src``-``dst`` edges to a union-find forest, where ``roots`` maps each node to its tree's smallest node."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node reachable within a bounded chunk of edges (a map-side combine)."""
    for edges in _chunk_batches(batches):
        endpoints = (
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[node_indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[node_indices], 2)

        roots = merge_trees(np.arange(len(ranks)), src, dst)
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (a representative node), given edges with columns ``a`` and ``b``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each level assigns new
    pseudo-random ranks, merges each node into the minimum-rank node found to be reachable, and repeats
    on the contracted graph. The number of levels is logarithmic regardless of topology.
    The shrinking graph is coalesced into fewer partitions, so each task sees enough edges to make progress.
    ``edges`` is read more than once.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    level_mappings = []
    edges_per_task = min(max_group_rows(edges.sparkSession), MAX_EDGES_PER_CHUNK)
    for level in count():
        num_tasks = edges.count() // edges_per_task + 1
        ranked = edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {level}) AS rank_a",
            f"xxhash64(b, {level}) AS rank_b",
        )
        local_roots = ranked.coalesce(num_tasks).mapInArrow(
            _contract_local_components,
            f"node {node_type}, root {node_type}, rank bigint",
        )
        if num_tasks == 1:
            level_mappings.append(
                checkpoint(local_roots.selectExpr("node", "root AS component"))
            )
            break
        mapping = checkpoint(
            local_roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
        )
        level_mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                join_skewed(edges, mapping.toDF(endpoint, "merged"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = checkpoint(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    components = level_mappings.pop()
    for mapping in reversed(level_mappings):
        resolved = join_skewed(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = checkpoint(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def find_hostile_networks(scored: DataFrame) -> DataFrame:
    """Assign each account with a hostile message to or from another account to its network (connected component)."""
    edges = checkpoint(
        exclude_self_payments(scored).where("hostile").groupBy(*PAIR_KEYS).count()
    )
    components = connected_components(edges.select(*PAIR_KEYS).toDF("a", "b"))
    network_stats = components.groupBy("component").agg(
        F.min("node").alias("network_id"), F.count("*").alias("network_accounts")
    )
    message_counts = (
        edges.selectExpr(
            "stack(2, sender_id, count, 0L, receiver_id, 0L, count) AS (node, sent, received)"
        )
        .groupBy("node")
        .agg(
            F.sum("sent").alias("hostile_sent"),
            F.sum("received").alias("hostile_received"),
        )
    )
    return (
        join_skewed(components, network_stats, ["component"])
        .join(message_counts, "node")
        .selectExpr(
            "node AS account_id",
            "network_id",
            "network_accounts",
            "hostile_sent",
            "hostile_received",
        )
    )


def compute_personalized_pagerank(
    deliveries: DataFrame,
    verdicts: DataFrame,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank on the undirected payment graph, seeded with the senders of confirmed cases."""
    symmetric_edges_sql = "stack(2, sender_id, receiver_id, receiver_id, sender_id) AS (account_id, neighbour)"
    edges = checkpoint(
        exclude_self_payments(deliveries).selectExpr(symmetric_edges_sql).distinct()
    )
    confirmed_senders = (
        verdicts.where("label = 1")
        .selectExpr("sender_id AS account_id", "true AS confirmed_sender")
        .distinct()
    )
    degrees = edges.groupBy("account_id").agg(F.count("*").alias("neighbours"))
    accounts = checkpoint(
        degrees.join(confirmed_senders, "account_id", "left")
        .fillna({"confirmed_sender": False})
        .withColumn(
            "shards", ceil(col("neighbours") / max_group_rows(edges.sparkSession))
        )
    )
    num_seeds, num_hubs = accounts.selectExpr(
        "count_if(confirmed_sender)", "count_if(shards > 1)"
    ).first()

    # To avoid skew, salt each hub's edges into shards and replicate its contribution to every shard.
    join_keys = ["account_id", "shard"] if num_hubs else ["account_id"]
    if num_hubs:
        hub_shards = broadcast_if_small(
            accounts.where("shards > 1").select("account_id", "shards")
        )
        edges = edges.join(hub_shards, "account_id", "left").selectExpr(
            "account_id",
            "neighbour",
            "pmod(xxhash64(neighbour), coalesce(shards, 1)) AS shard",
        )

    restart_probability = col("confirmed_sender").cast("double") / max(num_seeds, 1)
    ranks = accounts.withColumn("proximity", restart_probability)
    for iteration in range(1, num_iterations + 1):
        contributions = ranks.selectExpr(
            "account_id", "shards", "proximity / neighbours AS share"
        )
        if num_hubs:
            contributions = contributions.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard"
            )
        inflow = (
            edges.join(contributions, join_keys)
            .groupBy("neighbour")
            .sum("share")
            .toDF("account_id", "inflow")
        )
        ranks = accounts.join(inflow, "account_id").select(
            *accounts.columns,
            ((1 - damping) * restart_probability + damping * col("inflow")).alias(
                "proximity"
            ),
        )
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < num_iterations:
            ranks = checkpoint(ranks)
    return ranks.select("account_id", "neighbours", "confirmed_sender", "proximity")
