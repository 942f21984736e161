"""Backtracking byte-pair encoding (BPE), and decoding via an offset table.

Of all possible tokenizations of a word, the one BPE produces is the only one in which every adjacent pair is
compatible: encoding the pair's bytes in isolation yields the same two tokens. The encoder therefore never applies
merges. It takes the longest matching token, falls back to shorter ones until one is compatible with the previous token,
and backtracks if none is. Positions it has backtracked from are never retried, so the runtime is linear in word length.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import from_binary, to_binary, to_strings
from corretaje.llm.tasks import Columns, nest_row, apply_text_udf, unnest_row
from corretaje.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    load_tokenizer,
    read_tokenizer_file,
    require_word_tokenizer,
)

MAX_KNOWN_PAIRS = 1 << 19

_NO_TOKEN = -1
# With an end-of-word suffix, a word's last byte is a distinct symbol: its usual code point plus this offset.
_WORD_END = 0x200


def _char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _validate_tokenizer(content: bytes) -> None:
    spec = json.loads(content)
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError("Only plain BPE models are supported")
    symbols = {
        char + suffix
        for char in _char_to_byte_map()
        for suffix in ("", model["end_of_word_suffix"] or "")
    }
    if (
        "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or not symbols <= model["vocab"].keys()
    ):
        raise ValueError("The model must be byte-level and have a token for every byte")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("The decoder must be byte-level or absent")
    if any(
        token["single_word"] or token["normalized"] and spec["normalizer"]
        for token in spec["added_tokens"]
    ):
        raise ValueError("Added tokens must be matched anywhere in the raw text")
    require_word_tokenizer(content)


class BacktrackingEncoder:
    """Word-level encoder for a BPE model. Tokens are identified internally by rank, assigned in merge order."""

    def __init__(self, model: dict):
        self._suffix = model["end_of_word_suffix"] or ""
        self._ids, self._lengths, self._parts = [], [], []
        self._merged: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        ranks: dict[str, int] = {}

        def add_token(token: str, parts: tuple[int, int] | None) -> None:
            symbols = self._symbols_of_token(token)
            ranks[symbols] = len(self._ids)
            self._ids.append(model["vocab"][token])
            self._lengths.append(len(symbols))
            self._parts.append(parts)

        for token in model["vocab"]:
            if len(self._symbols_of_token(token)) == 1:
                add_token(token, None)
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ranks.get(left), ranks.get(self._symbols_of_token(right))
            # Skip unreachable merges: earlier merges may prevent these two tokens from ever being adjacent.
            if None not in pair and self._stay_apart(*pair):
                self._merged[pair] = len(self._ids)
                add_token(left + right, pair)

        self._matcher = Automaton()
        self._shorter = [_NO_TOKEN] * len(self._ids)
        for symbols, rank in ranks.items():
            self._matcher.add_word(symbols, (len(symbols) - 1, rank))
            prefixes = (symbols[:length] for length in range(len(symbols) - 1, 0, -1))
            self._shorter[rank] = next(
                (ranks[prefix] for prefix in prefixes if prefix in ranks), _NO_TOKEN
            )
        self._matcher.make_automaton()

    def _symbols_of_word(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END) if self._suffix else word

    def _symbols_of_token(self, token: str) -> str:
        word = token.removesuffix(self._suffix)
        return self._symbols_of_word(word) if word and word != token else token

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undoes their merges in reverse order and returns False if a merge across the boundary would have applied first.
        """
        rank_limit = len(self._ids)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left > right and self._parts[left]:
                rank_limit, left = left, self._parts[left][1]
            elif self._parts[right]:
                # Merges of equal rank apply left to right, so a merge across the boundary wins the tie.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        symbols = self._symbols_of_word(word)
        word_length = len(word)
        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._compatible
        if len(pair_cache) > MAX_KNOWN_PAIRS:
            pair_cache.clear()
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [_NO_TOKEN] * word_length
        for last_pos, (offset, token) in self._matcher.iter(symbols):
            longest_match[last_pos - offset] = token

        tokens, dead_ends = [], set()
        pos, token = 0, longest_match[0]
        while True:
            end = pos + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] << 32 | token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if end == word_length:
                    return [self._ids[token] for token in tokens]
                pos, token = end, longest_match[end]
            elif next_prefix[token] != _NO_TOKEN:
                token = next_prefix[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]


class BpeCodec:
    """Batch encoder and decoder for a tokenizer file, using the file's own normalizer and pre-tokenizer."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        tokenizer = load_tokenizer(content)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._encoder = BacktrackingEncoder(spec["model"])
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = re.compile(f"({added_pattern})").split
        self._cache = ChunkCache(self._encode_chunks)

        # If the tokenizer has no decoder, decoding joins the token strings with spaces.
        self._is_spaced = spec["decoder"] is None
        id_to_token = {idx: token for token, idx in tokenizer.get_vocab().items()}
        char_to_byte = _char_to_byte_map()
        token_bytes = [b""] * (max(id_to_token) + 2)
        for idx, token in id_to_token.items():
            is_bytes = not self._is_spaced and all(
                char in char_to_byte for char in token
            )
            token_bytes[idx] = (
                bytes(map(char_to_byte.get, token))
                if is_bytes
                else b" " * self._is_spaced + token.encode()
            )
        # The Arrow array acts as an offset table into one buffer of token bytes. Unknown ids map to the empty last entry.
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def _encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            ids = []
            for part in self._split_added(chunk):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for word, _ in self._split_words(self._normalise(part)):
                        ids += self._encoder.encode(word)
            yield ids

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_binary(*self._cache.encode(texts))

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = from_binary(encoded, TOKEN_ID_DTYPE)
        data, byte_offsets = from_binary(
            self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        )
        return pa.array(
            [
                text[self._is_spaced :]
                for text in to_strings(to_binary(data, byte_offsets[offsets]))
            ],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> Columns:
        ids = self.encode(texts)
        return ids, self.decode(ids)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> BpeCodec:
    return BpeCodec(content)


def _apply_codec(
    rows: DataFrame,
    tokenizer_file: str,
    method: Callable,
    column: str,
    return_type: str,
) -> Column:
    content = read_tokenizer_file(tokenizer_file)
    _validate_tokenizer(content)
    broadcast_content = rows.sparkSession.sparkContext.broadcast(content)
    return apply_text_udf(
        lambda values: method(_load_codec(broadcast_content.value), values),
        return_type,
        column,
    )


def token_count(ids: Column) -> Column:
    return (F.length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `ids` with the token ids of the full `text`, packed as little-endian unsigned 32-bit integers.

    The file must be a byte-level BPE model from the `tokenizers` library. The ids match that library's output with
    `add_special_tokens=False`; a special token that appears in the text is encoded as its id. Null or empty text yields
    no ids. Rows are encoded independently and keep their other columns, so duplicate rows and empty tables need no
    special handling.
    """
    return docs.withColumn(
        "ids", _apply_codec(docs, tokenizer_file, BpeCodec.encode, "text", "binary")
    )


def decode(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded` with the text of `ids`, including special tokens. Null and unknown ids yield no text."""
    return rows.withColumn(
        "decoded", _apply_codec(rows, tokenizer_file, BpeCodec.decode, "ids", "string")
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run `encode` and `decode` in one pass, to inspect how each text is tokenized and what information is lost."""
    nested_df = nest_row(
        docs,
        both=_apply_codec(
            docs,
            tokenizer_file,
            BpeCodec.round_trip,
            "text",
            "ids binary, decoded string",
        ),
    )
    return unnest_row(nested_df, ids=F.col("both.ids"), decoded=F.col("both.decoded"))
