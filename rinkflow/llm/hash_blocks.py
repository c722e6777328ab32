"""Merkle tree blocks stored in van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by the bottom
subtrees from left to right, each laid out recursively. The layout is cache-oblivious: a
leaf-to-root path touches few memory blocks regardless of cache line or page size. No pointers are
stored; a node's offset is computed from its depth and its index within the level.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

FAN_OUT = 16
DIGEST_DTYPE = np.dtype("V32")


def count_tree_nodes(levels: int) -> int:
    """Return the number of nodes in a complete tree with the given number of levels."""
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def tree_height(n_leaves: int) -> int:
    """Return the minimum height of a tree with `n_leaves` leaves."""
    return 0 if n_leaves <= 1 else 1 + tree_height(-(-n_leaves // FAN_OUT))


def node_offsets(levels: int, depth: int, indices: np.ndarray) -> np.ndarray:
    """Return the storage offsets of nodes at `depth` in a complete tree. The root has depth 0."""
    if levels == 1:
        return np.zeros_like(indices)
    top_levels = levels // 2
    if depth < top_levels:
        return node_offsets(top_levels, depth, indices)
    subtree, local_indices = np.divmod(indices, FAN_OUT ** (depth - top_levels))
    start = count_tree_nodes(top_levels) + subtree * count_tree_nodes(
        levels - top_levels
    )
    return start + node_offsets(levels - top_levels, depth - top_levels, local_indices)


@dataclass(frozen=True)
class Block:
    """Merkle tree of a given `height` over `width` leaves. `nodes` ends at the last used offset."""

    nodes: np.ndarray
    width: int
    height: int

    @staticmethod
    def over(digests: np.ndarray, height: int) -> "Block":
        """Build a block from leaf digests.

        Each parent is the SHA-256 of its children's concatenated hex digests, even with one child.
        """
        offsets = node_offsets(height + 1, height, np.arange(len(digests)))
        block = Block(np.zeros(offsets[-1] + 1, DIGEST_DTYPE), len(digests), height)
        block.nodes[offsets] = digests
        for level in range(height):
            parents = np.arange(block.count(level + 1))
            hashes = (
                hashlib.sha256(group.encode()).digest()
                for group in block.runs(level, parents)
            )
            block.nodes[block.places(level + 1, parents)] = np.frombuffer(
                b"".join(hashes), DIGEST_DTYPE
            )
        return block

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def count(self, level: int) -> int:
        """Return the number of nodes at `level`. Leaves are level 0."""
        return -(-self.width // FAN_OUT**level)

    def places(self, level: int, indices: np.ndarray) -> np.ndarray:
        return node_offsets(self.height + 1, self.height - level, indices)

    def runs(self, level: int, parents: np.ndarray) -> list[str]:
        """Return the concatenated hex digests of each parent's children.

        `parents` are node indices at `level + 1` and must be in ascending order.
        """
        children = (FAN_OUT * parents[:, None] + np.arange(FAN_OUT)).ravel()
        offsets = self.places(level, children[children < self.count(level)])
        hex_text = self.nodes[offsets].tobytes().hex()
        group_len = 2 * DIGEST_DTYPE.itemsize * FAN_OUT
        return [
            hex_text[start : start + group_len]
            for start in range(0, len(hex_text), group_len)
        ]

    def siblings(self, level: int, indices: np.ndarray) -> list[tuple[str, str]]:
        """Return the concatenated hex digests of each given node's left and right siblings."""
        parents, group_indices = np.unique(indices // FAN_OUT, return_inverse=True)
        groups = self.runs(level, parents)
        digest_len = 2 * DIGEST_DTYPE.itemsize
        return [
            (groups[group_idx][:start], groups[group_idx][start + digest_len :])
            for group_idx, start in zip(
                group_indices.tolist(), (indices % FAN_OUT * digest_len).tolist()
            )
        ]
