"""An in-memory reference Merkle tree for verifying the manifest."""

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of an (id, source, language, length, text) row."""
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Return the Merkle root and each node's proof path of ``(sibling, is_left)`` pairs."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index >> level
            path.append(
                (
                    nodes[node_index ^ 1] if node_index ^ 1 < len(nodes) else "",
                    node_index % 2 == 1,
                )
            )
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], paths


def compute_root_from_path(leaf: str, path: list[tuple[str, bool]]) -> str:
    """Compute the Merkle root from a leaf hash and its proof path."""
    for sibling, is_left in path:
        leaf = digest(sibling, leaf) if is_left else digest(leaf, sibling)
    return leaf


def build_proofs(rows: list[tuple]) -> list[tuple]:
    """Return each row with its leaf hash, language subtree root, Merkle root and proof path."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    language_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group))) for group in language_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, leaf_of(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            language_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]
