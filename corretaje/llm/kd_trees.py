"""K-d trees over the letter-count vectors of words, and dual-tree range search with bounding-box pruning.

Each vector is unary-encoded as a 64-bit *point*, where each bit is a splitting plane: "this letter occurs at least n
times". A bounding box's lower bound is then the AND of its points, its upper bound is their OR, and L1 distance is a
popcount. Only the 64 most discriminative planes are kept. This can only underestimate distances, so the search has no
false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Code points are mapped into this many dimensions. Lowercase ASCII and Latin-1 letters do not collide.
DIMENSIONS = 80
NUM_PLANES = 64

_PAIR_BATCH_SIZE = 20_000


def letter_counts(code_points: np.ndarray) -> np.ndarray:
    """Convert the code points of equal-length words, one word per row, to letter-count vectors."""
    counts = np.zeros(
        (len(code_points), DIMENSIONS), np.min_scalar_type(code_points.shape[1])
    )
    flat_indices = (
        np.arange(len(code_points))[:, None] * DIMENSIONS + code_points % DIMENSIONS
    )
    np.add.at(counts.ravel(), flat_indices.ravel(), counts.dtype.type(1))
    return counts


class Planes(NamedTuple):
    """Candidate splitting planes, best first. Plane `i` splits at `counts[i]` occurrences of `letters[i]`."""

    letters: np.ndarray
    counts: np.ndarray

    @classmethod
    def dividing(cls, vectors: np.ndarray) -> "Planes":
        """Select the planes that split `vectors` most evenly."""
        planes = []
        for letter in np.flatnonzero(vectors.any(axis=0)):
            counts, frequencies = np.unique(vectors[:, letter], return_counts=True)
            imbalances = np.abs(2 * np.cumsum(frequencies) - len(vectors))
            planes += [
                (imbalance, letter, count)
                for imbalance, count in zip(imbalances, counts[1:])
            ]
        return cls(
            *np.array(sorted(planes)[:NUM_PLANES], np.int64).reshape(-1, 3).T[1:]
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as points. The first plane is the most significant bit, so points sort in leaf order."""
        bits = np.zeros((len(vectors), NUM_PLANES), bool)
        bits[:, : len(self.letters)] = vectors[:, self.letters] >= self.counts
        return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)


class KdTree(NamedTuple):
    """Per-node arrays, root first: bounding box, index of the `first` point, and left `child` index (0 for a leaf)."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    child: np.ndarray


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values ^ values >> np.uint64(1)


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()


def _build_levels(points: np.ndarray, leaf_size: int) -> list[KdTree]:
    """Split each node at the first plane that separates its sorted points. Child boxes partition the parent's box."""
    starts, ends = np.array([0]), np.array([len(points)])
    low, high = np.zeros(1, np.uint64), ~np.zeros(1, np.uint64)
    levels, num_nodes = [], 1
    while len(starts):
        is_split = (points[starts] != points[ends - 1]) & (ends - starts > leaf_size)
        levels.append(
            KdTree(
                low,
                high,
                starts,
                np.where(is_split, num_nodes + 2 * np.cumsum(is_split) - 2, 0),
            )
        )
        starts, ends, low, high = (
            column[is_split] for column in (starts, ends, low, high)
        )
        plane = _highest_bit(points[starts] ^ points[ends - 1])
        split_indices = np.searchsorted(
            points, points[ends - 1] & ~(plane - np.uint64(1))
        )
        starts, ends = _interleave(starts, split_indices), _interleave(
            split_indices, ends
        )
        low, high = _interleave(low, low | plane), _interleave(high & ~plane, high)
        num_nodes += len(starts)
    return levels


def build_covering_tree(points: np.ndarray, leaf_size: int) -> KdTree:
    """Build a tree whose leaves partition the whole space, so unseen points also map to a leaf.

    `points` must be sorted and non-empty.
    """
    return KdTree(*map(np.concatenate, zip(*_build_levels(points, leaf_size))))


def build_tight_tree(points: np.ndarray) -> KdTree:
    """Build a tree with one leaf per point and minimal bounding boxes.

    `points` must be distinct, sorted and non-empty.
    """
    levels = _build_levels(points, 1)
    tree = KdTree(*map(np.concatenate, zip(*levels)))
    end = len(tree.first)
    for _, _, first, left_child in reversed(levels):
        nodes = slice(end - len(first), end)
        right_child = left_child + (left_child > 0)
        tree.low[nodes] = np.where(
            left_child, tree.low[left_child] & tree.low[right_child], points[first]
        )
        tree.high[nodes] = np.where(
            left_child, tree.high[left_child] | tree.high[right_child], points[first]
        )
        end = nodes.start
    return tree


def _expand_nodes(
    tree: KdTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs with each internal node in `nodes` replaced by its two children."""
    children = tree.child[nodes]
    internal = np.flatnonzero(children)
    return np.append(
        np.where(children, children, nodes), children[internal] + 1
    ), np.append(paired_nodes, paired_nodes[internal])


def range_search(
    left_tree: KdTree, right_tree: KdTree, max_extra: int, max_missing: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of leaves within range of each other, identifying each leaf by the index of its first point.

    Two boxes are in range if some vector in the left box has at most `max_extra` extra letters and at most
    `max_missing` missing letters relative to some vector in the right box. Their L1 distance is then at most the sum
    of the two limits. Out-of-range pairs are pruned along with their subtrees. The traversal is depth-first to keep
    few pairs in memory at a time.
    """
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        left, right = stack.pop()
        in_range = (
            np.bitwise_count(left_tree.low[left] & ~right_tree.high[right]) <= max_extra
        )
        in_range &= (
            np.bitwise_count(right_tree.low[right] & ~left_tree.high[left])
            <= max_missing
        )
        left, right = left[in_range], right[in_range]
        is_leaf_pair = (left_tree.child[left] | right_tree.child[right]) == 0
        if is_leaf_pair.any():
            yield left_tree.first[left[is_leaf_pair]], right_tree.first[
                right[is_leaf_pair]
            ]
        left, right = _expand_nodes(
            left_tree, left[~is_leaf_pair], right[~is_leaf_pair]
        )
        right, left = _expand_nodes(right_tree, right, left)
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    left[start : start + _PAIR_BATCH_SIZE],
                    right[start : start + _PAIR_BATCH_SIZE],
                )
            )
