"""Signature trees over sets, and a dual-tree traversal that finds the similar pairs between two trees.

A leaf stores a set's size and a bitmap with one bit for each shingle that it shares with another leaf. An internal node
stores the bitwise OR of its descendants' bitmaps and the range of their sizes.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from corretaje.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

FANOUT = 4

_BITMAP_WORDS_PER_BATCH = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one depth. The children of node i start at index FANOUT * i of the next level."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_leaf_bitmaps(
    atoms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build a bitmap per row of atoms. An atom represents `weight` shingles and gets bits only if rows share it."""
    _, first_indices, inverse, counts = np.unique(
        atoms, return_index=True, return_inverse=True, return_counts=True
    )
    widths = np.where(counts > 1, weights[first_indices], 0)
    bit_offsets = lengths_to_offsets(widths)
    bits = concat_ranges(bit_offsets[inverse], widths[inverse])
    bitmaps = np.zeros((len(offsets) - 1, bit_offsets[-1] // 64 + 1), np.uint64)
    word_indices = np.repeat(
        offsets_to_row_indices(offsets), widths[inverse]
    ) * bitmaps.shape[1] + (bits >> 6)
    np.add.at(bitmaps.reshape(-1), word_indices, 1 << (bits & 63).astype(np.uint64))
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build a tree bottom-up from the leaves in their given order, and return its levels, root first."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[0].smallest) > 1:
        child_starts = np.arange(0, len(levels[0].smallest), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        levels.insert(
            0,
            TreeLevel(
                *(
                    reducer.reduceat(values, child_starts)
                    for reducer, values in zip(reducers, levels[0])
                )
            ),
        )
    return levels


def _may_be_similar(
    a: TreeLevel, b: TreeLevel, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's upper bound on Jaccard similarity reaches the threshold. Exact for leaves."""
    overlap = np.minimum(a.largest[left], b.largest[right])
    batch_size = _BITMAP_WORDS_PER_BATCH // a.bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = np.bitwise_count(
            a.bitmaps[left[batch]] & b.bitmaps[right[batch]]
        ).sum(axis=1, dtype=np.int64)
        overlap[batch] = np.minimum(overlap[batch], shared_bits)
    union = (
        np.maximum(a.smallest[left], overlap)
        + np.maximum(b.smallest[right], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def find_similar_leaves(
    first: list[TreeLevel], second: list[TreeLevel], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf pairs whose Jaccard similarity reaches the threshold. A self-join returns each pair once."""
    is_self_join = first is second
    depth = max(len(first), len(second))
    first, second = (tree[:1] * (depth - len(tree)) + tree for tree in (first, second))
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    left = right = np.zeros(1, np.int64)
    for a, b in zip(first, second):
        left = np.add.outer(left * FANOUT, left_child)
        right = np.add.outer(right * FANOUT, right_child)
        is_valid = (
            (left < len(a.smallest))
            & (right < len(b.smallest))
            & ((left <= right) | (not is_self_join))
        )
        left, right = left[is_valid], right[is_valid]
        is_candidate = _may_be_similar(a, b, left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
    is_distinct = (left != right) | (not is_self_join)
    return left[is_distinct], right[is_distinct]
