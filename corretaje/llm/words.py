"""Tokenize a batch of texts into words and word shingles, represented as 64-bit hashes.

Texts are split on ASCII whitespace and A-Z is lowercased. A null text has no words.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from corretaje.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    make_salts,
    concat_ranges,
)

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)
_LONG_SPAN_BYTES = 64
_LENGTH_SALTS = make_salts(_LONG_SPAN_BYTES + 1)


class RaggedHashes(NamedTuple):
    """A ragged array with one row of hashes per text."""

    values: np.ndarray
    offsets: np.ndarray


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, processing eight bytes at a time, vectorized across all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        _LENGTH_SALTS[lengths.clip(max=_LONG_SPAN_BYTES)]
        ^ (int64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                int64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
        )
        pending = pending[remaining > 8]
    hashes.view(np.uint64)[pending] = np.array(
        [xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending], np.uint64
    )
    return hashes


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte positions of each word, and each text's offset into those arrays."""
    is_space = is_ascii_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(~is_space[boundaries[:-1]])
    starts = boundaries[word_indices]
    return starts, boundaries[word_indices + 1], np.searchsorted(starts, offsets)


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedHashes:
    """Hash every sequence of `shingle_size` consecutive words, in order.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    data, text_offsets = from_binary(texts)
    starts, ends, word_offsets = find_word_spans(data, text_offsets)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    word_hashes = hash_spans(data + is_upper * np.uint8(32), starts, ends)

    # Zero-pad between texts so that no shingle crosses a text boundary.
    counts = np.diff(word_offsets)
    padded_starts = word_offsets[:-1] + np.arange(len(counts)) * shingle_size
    padded = np.zeros(len(word_hashes) + (len(counts) + 1) * shingle_size, np.int64)
    padded[concat_ranges(padded_starts, counts)] = word_hashes
    combined = sum(
        padded[i : i - shingle_size] * (salt | 1)
        for i, salt in enumerate(make_salts(shingle_size))
    )
    counts = np.maximum(counts - shingle_size + 1, counts.clip(max=1))
    return RaggedHashes(
        mix64(combined[concat_ranges(padded_starts, counts)]),
        lengths_to_offsets(counts),
    )


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[RaggedHashes, np.ndarray]:
    """Return the distinct shingle hashes of each text and their frequencies within that text."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_bounds = run_offsets(offsets_to_row_indices(offsets), hashes)
    return RaggedHashes(
        hashes[run_bounds[:-1]], np.searchsorted(run_bounds, offsets)
    ), np.diff(run_bounds)
