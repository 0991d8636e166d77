"""An aligned subtree of a Merkle tree, stored in van Emde Boas layout.

The subtree is split at half its height. The top half is stored first, followed by each bottom subtree, and all are
laid out recursively. A leaf-to-root path therefore touches few pages or cache lines regardless of their size, and a
node's address can be computed from its depth and index alone (Prokop, "Cache-oblivious algorithms", 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32
NO_SIBLING = -1


def get_node_address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the addresses of the nodes at `depth` and `index` in a complete tree of `levels` levels (root at 0)."""
    if levels == 1:
        return index
    top_levels = levels // 2
    if depth < top_levels:
        return get_node_address(top_levels, depth, index)
    bottom_levels = levels - top_levels
    subtree, local_index = np.divmod(index, 1 << depth - top_levels)
    return (
        _node_count(top_levels)
        + subtree * _node_count(bottom_levels)
        + get_node_address(bottom_levels, depth - top_levels, local_index)
    )


@dataclass(frozen=True)
class Block:
    """The digests of a subtree with `inputs` leaves and `height` levels above them. Unused slots are zero-filled."""

    height: int
    inputs: int
    nodes: np.ndarray

    @classmethod
    def build(cls, digests: Sequence[str], height: int) -> Block:
        """Build a block from leaf digests. Each parent is the SHA-256 of its one or two children's hex digests."""
        block = cls(
            height,
            len(digests),
            np.zeros((_node_count(height + 1), DIGEST_BYTES), np.uint8),
        )
        block._put(height, bytes.fromhex("".join(digests)))
        pair_size = 4 * DIGEST_BYTES
        for depth in range(height, 0, -1):
            level_hex = block.nodes[block._level(depth)].tobytes().hex().encode()
            block._put(
                depth - 1,
                b"".join(
                    sha256(level_hex[i : i + pair_size]).digest()
                    for i in range(0, len(level_hex), pair_size)
                ),
            )
        return block

    @classmethod
    def read(cls, data: bytes, inputs: int) -> Block:
        nodes = np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)
        return cls(len(nodes).bit_length() - 1, inputs, nodes)

    def siblings(self, leaf_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right sibling addresses along each leaf-to-root path, with `NO_SIBLING` where absent."""
        left, right = np.full((2, len(leaf_indices), self.height), NO_SIBLING)
        for step in range(self.height):
            node = leaf_indices >> step
            depth = self.height - step
            sibling = node ^ 1
            addresses = np.where(
                sibling < self._width(depth),
                get_node_address(self.height + 1, depth, sibling),
                NO_SIBLING,
            )
            left[sibling < node, step], right[sibling > node, step] = (
                addresses[sibling < node],
                addresses[sibling > node],
            )
        return left, right

    def _width(self, depth: int) -> int:
        return (self.inputs - 1 >> self.height - depth) + 1

    def _level(self, depth: int) -> np.ndarray:
        return get_node_address(self.height + 1, depth, np.arange(self._width(depth)))

    def _put(self, depth: int, digests: bytes) -> None:
        self.nodes[self._level(depth)] = np.frombuffer(digests, np.uint8).reshape(
            -1, DIGEST_BYTES
        )


def _node_count(levels: int) -> int:
    return (1 << levels) - 1
