"""Content-defined chunking of texts, with per-text statistics aggregated from cached chunk summaries.

A chunk ends where the rolling hash of the last few bytes falls below a threshold. A passage is therefore split the same
way regardless of its position, so documents that share it also share its chunks, and a worker scans each only once.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corretaje.llm.arrays import from_binary, make_salts, concat_ranges

TARGET_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 2048
CHUNK_CACHE_SIZE = 1 << 14
# Hashing needs 12 bytes of working memory per input byte, so data is hashed in blocks of this size to bound memory use.
HASHED_AT_ONCE = 1 << 15

# Each step shifts the hash by one bit, so its 16 bits depend on the last 16 bytes.
_GEAR_TABLE = make_salts(256).astype(np.uint16)
_HASH_WINDOW = 16
# UTF-8 bytes that do not start a code point.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the gear hash `h = 2 h + gear[byte]` at every byte, in four passes that each double the window."""
    hashes, window = _GEAR_TABLE.take(data), 1
    while window < _HASH_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _candidate_boundaries(data: np.ndarray) -> np.ndarray:
    candidates = [np.empty(0, np.int64)]
    for start in range(0, len(data), HASHED_AT_ONCE):
        overlap = min(start, _HASH_WINDOW - 1)
        hashes = rolling_hashes(data[start - overlap : start + HASHED_AT_ONCE])[
            overlap:
        ]
        candidates.append(
            np.flatnonzero(hashes < 2**_HASH_WINDOW // TARGET_CHUNK_BYTES) + start + 1
        )
    return np.concatenate(candidates)


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted chunk boundaries of concatenated texts. No chunk is empty or spans two texts."""
    candidates = _candidate_boundaries(data)
    # Repetitive text yields candidates either everywhere or nowhere, so drop close ones and split oversized chunks.
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) > _HASH_WINDOW], offsets
    )
    n_splits = -(-np.diff(boundaries) // MAX_CHUNK_BYTES)
    starts = (
        np.repeat(boundaries[:-1], n_splits)
        + concat_ranges(np.zeros_like(n_splits), n_splits) * MAX_CHUNK_BYTES
    )
    return np.append(starts, boundaries[-1])


class ChunkSummary(NamedTuple):
    """A chunk's code point count, whether it contains a marker, and enough of each end to detect a split marker."""

    units: int
    has_marker: bool
    head: bytes
    tail: bytes


@lru_cache(maxsize=CHUNK_CACHE_SIZE)
def summarise(chunk: bytes, markers: tuple[bytes, ...]) -> ChunkSummary:
    """Summarise a chunk. The cache compares content as well as hashes, so a collision cannot return a wrong summary."""
    max_marker_len = max(map(len, markers))
    n_chars = len(chunk.translate(None, _UTF8_CONTINUATION_BYTES))
    return ChunkSummary(
        n_chars,
        any(marker in chunk for marker in markers),
        chunk[:max_marker_len],
        chunk[-max_marker_len:],
    )


class ChunkedText:
    """A text whose code point count (`units`) and `has_marker` flag are aggregated from its chunk summaries."""

    def __init__(self, chunks: Sequence[bytes], markers: tuple[bytes, ...]):
        summaries = [summarise(chunk, markers) for chunk in chunks]
        self._chunks = chunks
        self._units_before = [0, *accumulate(summary.units for summary in summaries)]
        self._bytes_before = [0, *accumulate(map(len, chunks))]
        self.units = self._units_before[-1]
        self.has_marker = _contains_marker(summaries, markers)

    def bytes_of(self, n_chars: int) -> int:
        """Return the byte length of the first `n_chars` code points, scanning only the chunk in which they end."""
        if n_chars >= self.units:
            return self._bytes_before[-1]
        chunk_idx = bisect_right(self._units_before, n_chars) - 1
        char_starts = np.flatnonzero(
            np.frombuffer(self._chunks[chunk_idx], np.uint8) & 0xC0 != 0x80
        )
        return self._bytes_before[chunk_idx] + int(
            char_starts[n_chars - self._units_before[chunk_idx]]
        )


def _contains_marker(
    summaries: Sequence[ChunkSummary], markers: tuple[bytes, ...]
) -> bool:
    """Return whether a marker occurs within a chunk or spans any number of chunk boundaries."""
    max_marker_len, tail = max(map(len, markers)), b""
    for summary in summaries:
        boundary_bytes = tail + summary.head
        if summary.has_marker or any(marker in boundary_bytes for marker in markers):
            return True
        tail = (tail + summary.tail)[-max_marker_len:]
    return False


def iter_chunked_texts(
    texts: pa.Array, markers: Sequence[str]
) -> Iterator[ChunkedText]:
    """Yield a `ChunkedText` for each text, treating nulls as empty strings."""
    data, offsets = from_binary(texts)
    boundaries = find_chunk_boundaries(data, offsets)
    content = data.tobytes()
    chunks = [content[start:end] for start, end in pairwise(boundaries.tolist())]
    encoded_markers = tuple(marker.encode() for marker in markers)
    for first, end in pairwise(np.searchsorted(boundaries, offsets).tolist()):
        yield ChunkedText(chunks[first:end], encoded_markers)
