"""Naive reference implementations of Merkle trees and tries, built one level or prefix at a time."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields: object) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def tree(leaves: Sequence[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) sibling digests per level."""
    proofs, level, height = [[] for _ in leaves], list(leaves), 0
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> height
            proof.append(
                (level[i - 1], "") if i % 2 else ("", "".join(level[i + 1 : i + 2]))
            )
        level, height = [
            digest(*level[i : i + 2]) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], proofs


def build_manifest(rows: Iterable[tuple]) -> tuple[str, list[tuple]]:
    """Return the Merkle root and an (id, leaf, subroot, proof) entry for each (id, group, leaf) row."""
    groups = defaultdict(list)
    for row_id, group, leaf_hash in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        groups[group].append((row_id, leaf_hash))
    sorted_groups = [
        groups[name]
        for name in sorted(
            groups, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    subtrees = [
        tree([leaf_hash for _, leaf_hash in members]) for members in sorted_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    return root, [
        (*member, subroot, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs, strict=True
        )
        for member, proof in zip(members, proofs, strict=True)
    ]


def compute_root_from_proof(node_hash: str, proof: Iterable[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def trie(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Return one trie node per conversation prefix.

    Each node holds its smallest conversation id, its depth, its parent's smallest conversation id, its conversation,
    child and leaf counts, the bytes saved by prefix sharing in its subtree, and a digest of the ids that end there.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        bytes_saved = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            parents.count(prefix),
            sum(path not in parents for path in subtree),
            bytes_saved,
        )
        nodes.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                *stats,
                digest(terminal_ids),
            )
        )
    return nodes
