"""Tokenizer loading and validation, and a cache that avoids re-encoding repeated words."""

import json
import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from corretaje.llm.arrays import (
    lookup_sorted,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_strings,
)
from corretaje.llm.words import is_ascii_space, hash_spans

# Token ids are stored in binary columns with this dtype, the format that training data loaders expect.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_IDS = 8_000_000

_CHUNKS_PER_BATCH = 2000
# Bytes that cannot start a UTF-8 whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_NON_SPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_PROBE_TEXT = "It's 12  café,\n\n olé\tthe end. a,b.c "


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare filename against TOKENIZER_DIR. Only this process needs access to it."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_bytes()


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is single-threaded by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_batch_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def require_word_tokenizer(content: bytes) -> None:
    """Raise ValueError if encoding a text chunk by chunk gives different ids from encoding it whole."""
    encode = make_batch_encoder(load_tokenizer(content))
    added_tokens = json.loads(content)["added_tokens"]
    data, offsets = from_binary(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    spans_words = len(_find_chunk_boundaries(data, offsets)) > len(offsets)
    spans_words |= any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    if (
        spans_words
        or ChunkCache(encode).encode(pa.array([_PROBE_TEXT]))[0].tolist()
        != encode([_PROBE_TEXT])[0]
    ):
        raise ValueError(
            "The tokenizer must split texts into words, and must not add a prefix to them"
        )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of word boundaries that can be safely identified from individual bytes.

    Boundaries fall before whitespace that follows non-whitespace, before a space that precedes non-whitespace, and
    between a letter and a full stop or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_ascii_space(data[1:]) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    )
    spaces = np.flatnonzero((data[:-1] == 0x20) & ~is_boundary[:-2])
    is_boundary[spaces] = _IS_NON_SPACE_START[data[spaces + 1]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Encodes texts chunk by chunk and caches the token ids. A chunk is a word with its leading whitespace.

    Chunks are keyed by a 64-bit hash in sorted arrays. The cache is cleared once it exceeds MAX_CACHED_IDS ids.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_chunks = encode_chunks
        self._forget()

    def _forget(self) -> None:
        self._keys, self._entries = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._offsets = np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, chunks: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            encoded = list(
                self._encode_chunks(to_strings(chunks.slice(start, _CHUNKS_PER_BATCH)))
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE))
            offsets.append(offsets[-1][-1] + np.cumsum(list(map(len, encoded))))
        positions = np.searchsorted(self._keys, keys)
        self._entries = np.insert(
            self._entries, positions, len(self._keys) + np.arange(len(keys))
        )
        self._keys = np.insert(self._keys, positions, keys)
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if max(len(self._ids), len(self._keys)) > MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = from_binary(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets)
        codes, keys = pd.factorize(
            hash_spans(data, boundaries[:-1], boundaries[1:]), sort=True
        )
        if len(misses := np.flatnonzero(lookup_sorted(self._keys, keys) < 0)):
            chunk_indices = np.empty(len(keys), np.int64)
            chunk_indices[codes] = np.arange(len(codes))
            self._learn(
                keys[misses], to_binary(data, boundaries).take(chunk_indices[misses])
            )
        entries = self._entries[np.searchsorted(self._keys, keys)]
        starts = self._offsets[entries]
        counts = (self._offsets[entries + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )
