"""Compute exact token counts without tokenizing, using a transducer and a parallel prefix scan.

Texts are split into equal-length chunks, which run through the transducer in parallel. A chunk's *state map* gives, for
each possible entry state, the exit state and the number of tokens emitted. Composing maps is associative, so a scan of
logarithmic depth gives each text's total. One very long text parallelizes as well as many short ones.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corretaje.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
)
from corretaje.llm.tasks import apply_text_udf
from corretaje.llm.transducer import (
    END_OF_TEXT,
    START_STATE,
    WORD_START,
    Transducer,
    parse_piece_ranks,
)
from corretaje.llm.vocabularies import read_tokenizer_file

CHUNK_SIZE = 128
MAX_STATES = 200_000

# States converge quickly, so this many preceding characters almost always determine a chunk's entry state.
_LOOKBACK_LENGTH = 16
_MAX_LANES = 1 << 15
_STATE_BITS = 32


def _chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of CHUNK_SIZE symbols and each text's row offsets, padding texts with at least one END_OF_TEXT."""
    normalized = [
        WORD_START + text.replace(" ", WORD_START) if text else "" for text in texts
    ]
    offsets = lengths_to_offsets([len(text) // CHUNK_SIZE + 1 for text in normalized])
    symbols = np.full(offsets[-1] * CHUNK_SIZE, END_OF_TEXT, np.int32)
    for text, start in zip(normalized, (offsets * CHUNK_SIZE).tolist()):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )
    return symbols.reshape(-1, CHUNK_SIZE), offsets


def _run_chunks(
    transducer: Transducer, chunks: np.ndarray, rows: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Run the selected chunks from the given entry states and return their exit states and token counts."""
    results = np.stack([states, np.zeros_like(states)])
    for start in range(0, len(rows), _MAX_LANES):
        current, total = results[:, start : start + _MAX_LANES]
        for symbols in np.ascontiguousarray(chunks[rows[start : start + _MAX_LANES]].T):
            current[:], emitted = transducer.step(current, symbols)
            total += emitted
    return results


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build all state maps as sorted entry keys (packed chunk and state), their successor keys and their token counts.

    Each map starts with the state predicted by the lookback and grows until it covers every exit state of the previous
    chunk. In a run like "aaaa", the lookback is uninformative and every chunk is missing the same states, so a missing
    state is added to all chunks with the same prediction at once.
    """
    rows = np.arange(len(chunks))
    predicted = _run_chunks(
        transducer,
        chunks[:, -_LOOKBACK_LENGTH:],
        rows - 1,
        np.full(len(rows), START_STATE),
    )[0]
    by_prediction = np.argsort(predicted)
    entries, exits, tokens = np.zeros((3, 0), np.int64)
    missing = rows << _STATE_BITS | predicted
    while len(missing):
        rows, states = np.divmod(missing, 1 << _STATE_BITS)
        exit_states, emitted = _run_chunks(transducer, chunks, rows, states)
        reached = (rows + 1) % len(chunks) << _STATE_BITS | exit_states
        entries = np.append(entries, missing)
        exits = np.append(exits, reached)
        tokens = np.append(tokens, emitted)

        rows, states = np.divmod(np.setdiff1d(reached, entries), 1 << _STATE_BITS)
        predictions, states = np.unique(np.stack([predicted[rows], states]), axis=1)
        first, end = (
            np.searchsorted(predicted, predictions, side, by_prediction)
            for side in ("left", "right")
        )
        missing = np.setdiff1d(
            by_prediction[concat_ranges(first, end - first)] << _STATE_BITS
            | states.repeat(end - first),
            entries,
        )
    order = np.argsort(entries)
    return entries[order], exits[order], tokens[order]


def count_batch_tokens(transducer: Transducer, texts: list[str]) -> np.ndarray:
    if len(transducer.states) > MAX_STATES:
        transducer.forget()
    chunks, offsets = _chunks(texts)
    entries, exits, tokens = _build_state_maps(transducer, chunks)

    # Scan by pointer jumping: each pass composes every entry with its successor, doubling the chunks it covers.
    # A text's last chunk points to a sentinel entry at index -1 that emits no tokens.
    successors = np.append(
        np.where(
            np.isin(exits >> _STATE_BITS, offsets), -1, lookup_sorted(entries, exits)
        ),
        -1,
    )
    tokens = np.append(tokens, 0)
    while successors.max() >= 0:
        tokens = tokens + tokens[successors]
        successors = successors[successors]
    return tokens[lookup_sorted(entries, offsets[:-1] << _STATE_BITS | START_STATE)]


@lru_cache(maxsize=1)
def _load_transducer(content: bytes) -> Transducer:
    return Transducer(parse_piece_ranks(content))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` under a SentencePiece BPE model with byte fallback.

    BOS and EOS tokens are not counted, and special token names are treated as ordinary text. Null or empty texts have
    0 tokens. Rows are counted independently and keep their other columns, so duplicate rows and empty input need no
    special handling.
    """
    content = read_tokenizer_file(model_file)
    parse_piece_ranks(content)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(content)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_batch_tokens(
                _load_transducer(model_broadcast.value), to_strings(texts)
            )
        )

    return docs.withColumn("n_tokens", apply_text_udf(count, "long", "text"))
