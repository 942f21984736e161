"""Compact windows over token sequences, an interval join on those windows, and verification of candidate matches.

A *passage* is a span of exactly `length` tokens, identified by its start position. Longer repeats are runs of
consecutive passages, so everything is represented as an interval [start, end) of start positions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from corretaje.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    make_salts,
    concat_ranges,
)
from corretaje.llm.words import SHINGLE_WORDS

MAX_HASH = 2**31 - 1


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for a duplicate passage: at least `min_words` words whose shingles reach the Jaccard `similarity`.

    A passage becomes a candidate for verification when `agreeing` of the `hashes` hash functions match the same source.
    More hash functions improve recall for near duplicates; exact duplicates are always found.
    """

    min_words: int = 50
    similarity: float = 0.8
    hashes: int = 4
    agreeing: int = 2
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 2**16
            and 1 <= self.agreeing <= self.hashes < 2**8
        ):
            raise ValueError(
                "Need shingle_words <= min_words < 65536 and agreeing <= hashes < 256, all positive"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")

    @property
    def length(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def needed_overlap(self) -> int:
        similarity = Fraction(self.similarity).limit_denominator(10_000)
        return ceil(2 * self.length * similarity / (1 + similarity))


def token_hashes(tokens: np.ndarray, num_hashes: int) -> Iterator[np.ndarray]:
    """Yield the token hashes, from 0 to MAX_HASH, for each of `num_hashes` deterministic hash functions."""
    return ((tokens * (salt | 1) >> 33) + 2**30 for salt in make_salts(num_hashes))


def cartesian_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each row's Cartesian tree whose subtree spans at least `length` tokens.

    The root is the leftmost minimum hash, and its children are the trees of the tokens before and after it. A passage
    has a node's token as its min-hash exactly when it lies within that node's subtree and contains the token. Returns
    each node's row index, its token position, and the interval in which those passages start. There are about two nodes
    per `length` tokens.

    A passage's node is the lowest common ancestor of its endpoints, which is its range minimum. Doubling computes all
    range minima in log(length) passes, even when repetitive text makes the tree deep. `hashes` must be below 2^31.
    """
    window_mins = hashes << 32 | np.arange(len(hashes))
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size += step
    passage_starts = concat_ranges(
        offsets[:-1], (np.diff(offsets) - length + 1).clip(min=0)
    )
    ancestors = window_mins[passage_starts]
    node_offsets = run_offsets(ancestors)
    starts = passage_starts[node_offsets[:-1]]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    starts -= offsets[rows]
    return (
        rows,
        (ancestors[node_offsets[:-1]] & 0xFFFFFFFF) - offsets[rows],
        starts,
        starts + np.diff(node_offsets),
    )


def find_overlaps(
    group_keys: Sequence[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    min_depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal intervals covered by at least `min_depth` intervals of the same group.

    Returns a representative row index from the group, the start and the end of each.
    """
    rows = np.tile(np.arange(len(starts)), 2)
    endpoints = np.concatenate([starts, ends])
    # The sort is stable, so starts precede ends at the same position and adjacent intervals merge.
    order = np.lexsort((endpoints, *(key[rows] for key in reversed(group_keys))))
    deltas = np.where(order < len(starts), 1, -1)
    depth = np.cumsum(deltas)
    opens = order[(depth == min_depth) & (deltas > 0)]
    closes = order[(depth == min_depth - 1) & (deltas < 0)]
    is_nonempty = endpoints[opens] < endpoints[closes]
    return (
        rows[opens[is_nonempty]],
        endpoints[opens[is_nonempty]],
        endpoints[closes[is_nonempty]],
    )


def consecutive_runs(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive ascending positions within a single row."""
    boundaries = run_offsets(
        positions - np.arange(len(positions)),
        np.searchsorted(offsets, positions, side="right"),
    )
    return positions[boundaries[:-1]], np.diff(boundaries)


def split_at_page_boundaries(
    starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray, page_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split intervals so that each part, once shifted, lies in one page. Returns each part's row, start and end."""
    first_pages = (starts + shifts) // page_size
    page_counts = (ends - 1 + shifts) // page_size - first_pages + 1
    rows = np.repeat(np.arange(len(starts)), page_counts)
    page_starts = concat_ranges(first_pages, page_counts) * page_size - shifts[rows]
    return (
        rows,
        np.maximum(starts[rows], page_starts),
        np.minimum(ends[rows], page_starts + page_size),
    )


def match_passages(
    query: np.ndarray,
    query_offsets: np.ndarray,
    source: np.ndarray,
    source_offsets: np.ndarray,
    length: int,
    min_overlap: int,
) -> np.ndarray:
    """Check whether each passage in the rows of `query` is a near duplicate of the aligned passage in `source`.

    A passage matches if at least `min_overlap` of its tokens pair one-to-one with equal source tokens at most
    `length - min_overlap` positions away, and its first and last tokens are both paired. The last condition keeps a
    match from extending into unrelated text. Tokens must be non-negative. A `source` row may be shorter than its
    `query` row.
    """
    max_shift = length - min_overlap
    row_lengths = np.diff(query_offsets)
    padded_offsets = lengths_to_offsets(row_lengths + max_shift) + max_shift
    row_starts = padded_offsets[:-1]
    padded_size = padded_offsets[-1] + 1
    unmatched = concat_ranges(row_starts, row_lengths)
    tokens = np.full(padded_size, -1)
    candidates = np.full(padded_size, -2)
    tokens[unmatched] = query
    candidates[
        np.arange(len(source))
        + (row_starts - source_offsets[:-1])[offsets_to_row_indices(source_offsets)]
    ] = source

    is_matched = np.zeros(padded_size, bool)
    overlap_deltas = np.zeros(padded_size, np.int64)
    for shift in sorted(range(-max_shift, max_shift + 1), key=abs):
        is_equal = tokens[unmatched] == candidates[unmatched + shift]
        matched = unmatched[is_equal]
        unmatched = unmatched[~is_equal]
        is_matched[matched], candidates[matched + shift] = True, -2
        # A matched pair counts only toward passages that contain both of its positions.
        np.add.at(overlap_deltas, (matched + max(shift, 0) - length + 1).clip(min=0), 1)
        overlap_deltas[matched + min(shift, 0) + 1] -= 1
    starts = concat_ranges(row_starts, row_lengths - length + 1)
    return (
        (np.cumsum(overlap_deltas)[starts] >= min_overlap)
        & is_matched[starts]
        & is_matched[starts + length - 1]
    )
