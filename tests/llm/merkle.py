"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each input node's proof path (its left and right siblings at every level)."""
    paths, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, index in zip(paths, indices, strict=True):
            start = index - index % fan_out
            path.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fan_out]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        indices = [index // fan_out for index in indices]
    return nodes[0], paths


def compute_expected_audit(
    rows: list[dict], tamper_fn=lambda row: row, fan_out: int = 8
) -> list[tuple]:
    """Return each row's ID, leaf, subroot, root, proof digest, root recomputed after ``tamper_fn``, and whether the roots match."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    result = []
    for group, (subroot, paths), subroot_path in zip(
        groups, subtrees, subroot_paths, strict=True
    ):
        for row, path in zip(group, paths, strict=True):
            computed_hash = leaf_of(tamper_fn(row))
            for left, right in path + subroot_path:
                computed_hash = digest(left, computed_hash, right)
            proof_digest = digest(
                *(left + right for left, right in path + subroot_path)
            )
            result.append(
                (
                    row["doc_id"],
                    leaf_of(row),
                    subroot,
                    root,
                    proof_digest,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return result
