"""Character n-gram extraction and interpolated Kneser-Ney language models (Chen and Goodman, 1999).

Letters are lowercased, and each run of non-letters is collapsed to one word boundary. An n-gram is identified by a
rolling hash with `symbol_bits` bits per character and the last character in the lowest bits, so a right shift gives its
context and a bitmask gives its suffix.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corretaje.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
    segment_sums,
    to_strings,
)

# Number of n-grams generated per batch. Bounds task memory without affecting the results.
NGRAMS_AT_ONCE = 1 << 20

_BOUNDARY_SYMBOL = 1
_DEFAULT_DISCOUNT = 0.75


def symbol_bits(order: int) -> int:
    return min(63 // order, 16)


@cache
def _symbol_table(bits: int) -> np.ndarray:
    """Return a lookup table from code point to hashed symbol."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")),
        code_points % ((1 << bits) - 2) + 2,
        _BOUNDARY_SYMBOL,
    ).astype(np.uint16)


def _encode_texts(
    texts: list[str], bits: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all texts, each left-padded with `padding` boundaries, and their unpadded lengths."""
    padded = [" " * padding + text.lower() + " " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    symbols = _symbol_table(bits).take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    is_letter = symbols != _BOUNDARY_SYMBOL
    keep_mask = is_letter | np.roll(is_letter, 1)
    counts = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    keep_mask[concat_ranges(offsets[:-1], np.full(len(padded), padding))] = True
    return symbols[keep_mask], counts


def iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all n-grams of the texts in bounded batches of (row indices, hashes, per-row offsets)."""
    bits, padding = symbol_bits(order), order - 1
    symbols, counts = _encode_texts(to_strings(texts), bits, padding)
    offsets = lengths_to_offsets(counts)
    for batch_start in range(0, offsets[-1], NGRAMS_AT_ONCE):
        bounds = offsets.clip(batch_start, batch_start + NGRAMS_AT_ONCE)
        rows = np.flatnonzero(np.diff(bounds))
        starts = bounds[rows] + rows * padding
        sizes = np.diff(bounds)[rows]
        hashes = np.zeros(starts[-1] + sizes[-1] - starts[0], np.int64)
        for position in range(starts[0], starts[0] + order):
            hashes <<= bits
            hashes |= symbols[position : position + len(hashes)]
        ends = (starts + sizes)[:-1]
        yield rows, np.delete(
            hashes, concat_ranges(ends - starts[0], starts[1:] - ends)
        ), lengths_to_offsets(sizes)


class NgramLevel(NamedTuple):
    """Parameters for one n-gram length, keyed by sorted hashes. Value arrays end with the default for unseen hashes."""

    hashes: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


# One level per n-gram length, starting with unigrams.
NgramModel = list[NgramLevel]


def estimate_level(hashes: np.ndarray, counts: np.ndarray, bits: int) -> NgramLevel:
    """Estimate discounted probabilities and backoff weights from sorted n-gram hashes and their counts.

    `counts` are raw counts for the highest order and continuation counts (distinct predecessors) for lower orders.
    """
    hashes = hashes[counts > 0]
    counts = counts[counts > 0]
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
    offsets = run_offsets(hashes >> bits)
    totals = segment_sums(counts, offsets)
    type_counts = np.diff(offsets)
    discounted = np.append((counts - discount) / np.repeat(totals, type_counts), 0)
    backoff_weights = np.append(discount * type_counts / totals, 1)
    return NgramLevel(
        hashes,
        discounted.astype(np.float32),
        hashes[offsets[:-1]] >> bits,
        backoff_weights.astype(np.float32),
    )


def compute_surprisals(
    models: Sequence[NgramModel], hashes: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of each n-gram."""
    bits = symbol_bits(order)
    level_lookups = []
    for length in range(order, 0, -1):
        suffixes, suffix_indices = np.unique(
            hashes & ((1 << bits * (length - 1)) - 1), return_inverse=True
        )
        level_lookups.insert(0, (hashes, hashes >> bits, suffix_indices))
        hashes = suffixes
    for model in models:
        probs = np.full(1, 1 / (1 << bits))
        for level, (query_hashes, contexts, suffix_indices) in zip(
            model, level_lookups
        ):
            backoff_probs = (
                level.left_over[lookup_sorted(level.contexts, contexts)]
                * probs[suffix_indices]
            )
            probs = (
                level.discounted[lookup_sorted(level.hashes, query_hashes)]
                + backoff_probs
            )
        yield -np.log2(probs)
