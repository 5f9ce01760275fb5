"""Build a Merkle manifest of a dataset: one root hash to publish, and an inclusion proof for each row.

Each row is a *leaf*. The leaves of a group (by default, a language) are sorted by ``doc_id``, and every eight
siblings are hashed into a parent until only the group's *subroot* remains. The subroots are combined the same
way into the *root*. Hashes are SHA-256 in lower-case hexadecimal, and are concatenated as text.

A *superblock* is the subtree over 4,096 consecutive nodes, and is the most that a task holds at once. The
bottom-up pass reduces each superblock to its root, and those roots form the next *tier*. The top-down pass
cogroups each superblock with its *outer proof*, the inclusion proof of its root. A single function then rebuilds
the subtree, appends the outer proof to each inner proof, and recomputes the root from them.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
)

from memowatch.errors import MemowatchError, require_columns
from memowatch.functions.fragments import aggregate
from memowatch.llm.tables import materialize, materialize_at
from memowatch.operators.ordered import (
    SLICE_COLUMN,
    before,
    with_range_slices,
    group_aggregate,
    with_running_in_slices,
)
from memowatch.operators.skew import join_skewed
from memowatch.sources.storage import Output

# A proof lists the concatenated siblings at each level, from the leaf up. This replaces the node on the path.
PROOF_PLACEHOLDER = "*"
NODE_SCHEMA = "tree binary, position bigint, size bigint, node string"


@dataclass(frozen=True)
class Layout:
    """The fields hashed into each leaf, and the shape of the tree."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    superblock_levels: int = 4
    """Only controls how the work is partitioned; it does not affect any hash."""

    def __post_init__(self):
        if (
            self.fan_out < 2
            or self.superblock_levels < 1
            or "doc_id" not in self.fields
        ):
            raise MemowatchError(f"cannot build a manifest with {self}")

    @property
    def superblock_nodes(self) -> int:
        return self.fan_out**self.superblock_levels

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``-`` if null and otherwise as ``<number of bytes>:<value>``."""
        values = (col(name).cast("string") for name in self.fields)
        encoded = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest, holding the leaves and one outer proof per superblock."""

    root: str | None
    layout: Layout
    leaves: DataFrame
    outer: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, output: Output, layout: Layout = DEFAULT_LAYOUT
    ) -> "Manifest":
        """Hash every row and write the manifest to ``output``, without shuffling any text.

        Null and empty fields hash differently. Null ids and the null group sort first, and groups are sorted by
        their UTF-8 bytes. Rows that share an id are sorted by leaf hash, and each duplicate row gets its own leaf.
        Columns outside the layout are ignored. An empty table has no leaves, and its root is None.
        """
        require_columns(
            documents.columns, [*layout.fields, layout.group], "the documents"
        )
        tree_key = coalesce(
            concat(lit("="), col(layout.group).cast("string")), lit("")
        ).cast("binary")
        hashed = documents.select(
            "doc_id", tree_key.alias("tree"), layout.leaf().alias("node")
        )
        summary = {}
        with output.new_edition(layout=asdict(layout), summary=summary) as folder:
            leaves = materialize_at(
                _with_node_positions(hashed, ["doc_id", "node"]), f"{folder}/leaves"
            )
            *group_tiers, subroots = _build_upper_tiers(leaves, layout)
            subroot_tier = materialize(
                _with_node_positions(
                    subroots.selectExpr("tree AS name", "X'' AS tree", "node"), ["name"]
                ),
                "subroots",
            )
            *upper_tiers, root_tier = _build_upper_tiers(subroot_tier, layout)
            summary["root"] = root_tier.agg(F.max("node")).first()[0]

            propagate = partial(_propagate_proofs, layout=layout)
            proofs = root_tier.selectExpr(
                "*", "node AS top", "CAST(array() AS array<string>) AS proof"
            )
            proofs = reduce(propagate, reversed([subroot_tier, *upper_tiers]), proofs)
            proofs = proofs.selectExpr(
                "name AS tree", "0L AS position", "node AS top", "proof"
            )
            outer_proofs = materialize_at(
                reduce(propagate, reversed(group_tiers), proofs).select(proofs.columns),
                f"{folder}/outer",
            )
        return cls(summary["root"], layout, leaves, outer_proofs)

    @classmethod
    def load(cls, output: Output) -> "Manifest":
        metadata = output.details()
        folder = output.current()
        leaves, outer_proofs = (
            output.spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "outer")
        )
        return cls(
            metadata["summary"]["root"],
            Layout(**metadata["layout"]),
            leaves,
            outer_proofs,
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row.

        See :func:`compute_root_from_proof` for verifying a proof.
        """
        return self._proven(self.leaves)

    def audit(self, replica: DataFrame) -> DataFrame:
        """Return :meth:`proofs`, plus the ``folded_root`` recomputed from ``replica`` and a ``verified`` flag.

        Each leaf is checked against an identical row of the replica if there is one, and otherwise against the
        modified row with the same id and the smallest hash. If neither exists, ``folded_root`` is null. One row
        verifies all of its duplicates; use :meth:`differences` to compare duplicate counts and find added rows.
        """
        differences = materialize(
            self.differences(replica).withColumn("id", struct("doc_id")), "differences"
        )
        modified = aggregate(
            differences.where("listed = 0"), ["id"], {"replacement": "min(leaf)"}
        )
        missing = differences.where("found = 0").selectExpr(
            "id", "leaf AS node", "true AS lost"
        )
        changes = materialize(
            join_skewed(missing, modified, ["id"], "left").drop("id"), "changed-leaves"
        )
        leaves = join_skewed(self.leaves, changes, ["node"], "left")
        audited = self._proven(
            leaves.selectExpr(
                *self.leaves.columns, "IF(lost, replacement, node) AS folded_root"
            )
        )
        return audited.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def differences(self, replica: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and ``leaf`` whose counts here (``listed``) and in ``replica`` (``found``) differ."""
        require_columns(replica.columns, self.layout.fields, "the copy")
        expected = self.leaves.selectExpr("doc_id", "node AS leaf", "true AS is_listed")
        combined = expected.union(
            replica.select("doc_id", self.layout.leaf(), lit(False))
        )
        counts = {"listed": "count_if(is_listed)", "found": "count_if(NOT is_listed)"}
        return aggregate(combined, ["doc_id", "leaf"], counts).where("listed <> found")

    def _proven(self, leaves: DataFrame) -> DataFrame:
        # Cast ids to strings, because pandas would round large integers in a column that contains nulls.
        rows = _propagate_proofs(
            self.outer,
            leaves.withColumn("doc_id", col("doc_id").cast("string")),
            self.layout,
        )
        return rows.select(
            col("doc_id").cast(leaves.schema["doc_id"].dataType),
            col("node").alias("leaf"),
            col("top").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            "proof",
            *set(leaves.columns) - set(self.leaves.columns),
        )


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, so that any subset of rows can be verified independently."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, siblings: sha2(
            replace(siblings, lit(PROOF_PLACEHOLDER), node), 256
        ),
    )


def _with_node_positions(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its tree and the ``size`` of that tree's level, using range partitioning."""
    order = [*order, "row_no"]
    agg_specs = {"position": before("sum", "1"), "size": group_aggregate("sum", "1")}
    sliced = with_range_slices(
        nodes.withColumn("row_no", monotonically_increasing_id()), ["tree"], order
    )
    return with_running_in_slices(
        sliced, ["tree"], order, agg_specs, slices=[SLICE_COLUMN]
    ).drop("row_no", SLICE_COLUMN)


def _group_by_superblock(nodes: DataFrame, layout: Layout) -> GroupedData:
    numbered = nodes.withColumn(
        "superblock", expr(f"position DIV {layout.superblock_nodes}")
    )
    return numbered.groupBy("tree", "superblock")


def _build_upper_tiers(nodes: DataFrame, layout: Layout) -> list[DataFrame]:
    """Repeatedly reduce superblocks to their roots and return each tier. The last has one node per tree."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        first_row, (node,) = (
            block.iloc[0],
            _build_levels(block.sort_values("position"), layout)[-1],
        )
        size = math.ceil(first_row["size"] / layout.superblock_nodes)
        return pd.DataFrame(
            [
                {
                    "tree": first_row["tree"],
                    "position": first_row["superblock"],
                    "size": size,
                    "node": node,
                }
            ]
        )

    tiers = []
    max_size = nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or max_size > 1:
        nodes = materialize(
            _group_by_superblock(nodes.drop("doc_id"), layout).applyInPandas(
                compute_block_root, NODE_SCHEMA
            ),
            "tier",
        )
        max_size = math.ceil(max_size / layout.superblock_nodes)
        tiers.append(nodes)
    return tiers


def _propagate_proofs(proven: DataFrame, nodes: DataFrame, layout: Layout) -> DataFrame:
    """Add each node's ``proof`` and its tree's root (``top``), derived from the parent tier ``proven``.

    If ``nodes`` has a ``folded_root`` column, it holds the hash to verify in place of the node, and is
    overwritten with the root recomputed from that hash.
    """

    def build_block_proofs(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block, proofs = block.sort_values("position").drop(columns="superblock"), [
            list(parent["proof"][0])
        ]
        for level in reversed(_build_levels(block, layout)[:-1]):
            proofs = [
                [
                    "".join(
                        [*siblings[:index], PROOF_PLACEHOLDER, *siblings[index + 1 :]]
                    ),
                    *parent_proof,
                ]
                for siblings, parent_proof in zip(
                    _group_siblings(level, layout), proofs, strict=True
                )
                for index in range(len(siblings))
            ]
        if "folded_root" in block:
            block["folded_root"] = list(map(_fold_proof, block["folded_root"], proofs))
        return block.assign(
            top=parent["top"][0], proof=pd.Series(proofs, block.index, object)
        )

    outer_proofs = proven.selectExpr(
        "tree", "position AS superblock", "top", "proof"
    ).groupBy("tree", "superblock")
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in nodes.dtypes),
            "top string",
            "proof array<string>",
        ]
    )
    return (
        _group_by_superblock(nodes, layout)
        .cogroup(outer_proofs)
        .applyInPandas(build_block_proofs, schema)
    )


def _build_levels(block: pd.DataFrame, layout: Layout) -> list[list[str]]:
    """Return the hashes at each level of a sorted superblock, bottom-up. A shallow tree has fewer levels."""
    levels = [block["node"].tolist()]
    size = block["size"].iloc[0]
    while size > 1 and len(levels) <= layout.superblock_levels:
        levels.append(
            [
                _sha256_hex("".join(siblings))
                for siblings in _group_siblings(levels[-1], layout)
            ]
        )
        size = math.ceil(size / layout.fan_out)
    return levels


def _group_siblings(level: list[str], layout: Layout) -> list[list[str]]:
    return [
        level[start : start + layout.fan_out]
        for start in range(0, len(level), layout.fan_out)
    ]


def _fold_proof(leaf: str | None, proof: list[str]) -> str | None:
    return (
        None
        if pd.isna(leaf)
        else reduce(
            lambda node, siblings: _sha256_hex(
                siblings.replace(PROOF_PLACEHOLDER, node)
            ),
            proof,
            leaf,
        )
    )


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
