"""A SentencePiece BPE model as a deterministic finite-state transducer from characters to token counts.

A sequence of pieces is the encoding of its text if and only if no merge would cross the boundary between two adjacent
pieces. The text read so far can therefore be summarized by its *hypotheses*: for each position where an unfinished
piece may have started, the characters read since, the pieces they can still become, and the number of preceding tokens.
A state is a list of hypotheses. Each transition emits the token count common to all hypotheses, which keeps the number
of states finite.

There are far more states than any corpus visits, so transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

from corretaje.llm.arrays import GOLDEN_RATIO_64, concat_ranges

# The model replaces spaces with this character and prepends one to every text.
WORD_START = "▁"
END_OF_TEXT = 0x110000
START_STATE = 0

_SYMBOL_BITS = 21
_EMITTED_BITS = 16
_TABLE_BITS = 21
_EMPTY_SLOT = -1

# The prefix read so far, and a bitmask of the pieces with that prefix that are still possible.
Hypothesis = tuple[str, int]
# Pairs of (hypothesis id, tokens not yet emitted). The hypothesis with an empty prefix comes last.
State = tuple[tuple[int, int], ...]


def parse_piece_ranks(content: bytes) -> dict[str, float]:
    """Return the merge rank of each normal piece; lower ranks merge first. Raise ValueError for unsupported models."""
    model = SentencePieceProcessor(model_proto=content)
    piece_ids = range(model.get_piece_size())
    if sum(map(model.is_byte, piece_ids)) != 256 or any(
        map(model.is_unused, piece_ids)
    ):
        raise ValueError("The model must fall back on bytes and have no unused pieces")
    probe = " a  ﬁ\n"
    if model.normalize(probe) != WORD_START + probe.replace(" ", WORD_START):
        raise ValueError(
            "The model must keep texts as they are, but for marking blanks and adding one in front"
        )
    normal_ids = (
        i
        for i in piece_ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if (
        not all(rank.is_integer() for rank in ranks.values())
        or not set("".join(ranks)) <= ranks.keys()
    ):
        raise ValueError(
            "The model must be a BPE model with a piece for each of its characters"
        )
    return ranks


def _find_last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, str]:
    """Return the two pieces joined by the final merge when `piece` is encoded on its own."""
    parts = list(piece)
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, inf), index)
            for index, (left, right) in enumerate(pairwise(parts))
        )
        if rank > ranks[piece]:
            raise ValueError(f"The piece {piece!r} is not made from earlier pieces")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


class _PieceIndex:
    """A sorted index of pieces that supports prefix lookups and finding which pieces may follow another."""

    def __init__(self, ranks: dict[str, float]):
        self.names = sorted(ranks)
        self._ranks = ranks
        self._parts = {
            piece: _find_last_merge(piece, ranks) for piece in ranks if len(piece) > 1
        }
        # Index pieces by each leftmost sub-piece in their merge history, ordered by descending merge rank.
        prefixes = sorted(
            (prefix, -merge_rank, index)
            for index, name in enumerate(self.names)
            for prefix, merge_rank in self._edges(name, 0)
        )
        self._by_start = np.array([index for *_, index in prefixes])
        # A merge conflicts with every piece whose leftmost sub-piece is still its right operand when it is applied.
        self._thefts = defaultdict(list)
        for piece, (left, right) in self._parts.items():
            first = bisect_left(prefixes, (right,))
            end = bisect_left(prefixes, (right, -ranks[piece], inf))
            self._thefts[left].append((ranks[piece], first, end - first))

    def _edges(self, piece: str, side: int) -> Iterator[tuple[str, float]]:
        """Yield each sub-piece along one side of a piece's merge tree, with the rank of the merge that consumes it."""
        yield piece, inf
        while piece in self._parts:
            yield self._parts[piece][side], self._ranks[piece]
            piece = self._parts[piece][side]

    def followers(self, piece: str) -> int:
        """Return a bitmask of the pieces that can follow `piece` without a merge crossing the boundary."""
        conflicts = [
            span
            for suffix, merge_rank in self._edges(piece, 1)
            for rank, *span in self._thefts[suffix]
            if rank < merge_rank
        ]
        allowed = np.ones(len(self.names), bool)
        allowed[
            self._by_start[
                concat_ranges(*np.array(conflicts, np.int64).reshape(-1, 2).T)
            ]
        ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def starting_with(self, prefix: str) -> tuple[int, int]:
        return bisect_left(self.names, prefix), bisect_left(
            self.names, prefix + "\U0010ffff"
        )


class Transducer:
    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        self._pieces = _PieceIndex(ranks)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions. This invalidates every state id except START_STATE."""
        self._threads: list[Hypothesis] = []
        self._thread_numbers: dict[Hypothesis, int] = {}
        self._after_piece: dict[str, int] = {}
        self._advanced: dict[tuple[int, str], tuple[int | None, int | None]] = {}
        self.states: list[State] = [
            ((self._thread("", (1 << len(self._ranks)) - 1), 0),)
        ]
        self._state_numbers = {self.states[START_STATE]: START_STATE}
        self._empty_table()

    def _empty_table(self) -> None:
        self._keys = np.full(1 << _TABLE_BITS, _EMPTY_SLOT)
        self._transitions = np.zeros(1 << _TABLE_BITS, np.int64)
        self._filled = 0

    def _thread(self, prefix: str, piece_mask: int) -> int:
        hypothesis_id = self._thread_numbers.setdefault(
            (prefix, piece_mask), len(self._threads)
        )
        if hypothesis_id == len(self._threads):
            self._threads.append((prefix, piece_mask))
        return hypothesis_id

    def _advance(
        self, hypothesis_id: int, character: str
    ) -> tuple[int | None, int | None]:
        """Return the ids of the extended hypothesis and of the new one if a piece completes. Either may be None."""
        prefix, piece_mask = self._threads[hypothesis_id]
        extended = prefix + character
        first, end = self._pieces.starting_with(extended)
        piece_mask = piece_mask >> (first - self._pieces.starting_with(prefix)[0]) & (
            (1 << (end - first)) - 1
        )
        is_complete = extended in self._ranks and piece_mask & 1
        if is_complete and extended not in self._after_piece:
            self._after_piece[extended] = self._thread(
                "", self._pieces.followers(extended)
            )
        piece_mask -= is_complete
        return self._thread(extended, piece_mask) if piece_mask else None, (
            self._after_piece[extended] if is_complete else None
        )

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Return the next state and emitted token count. Out-of-vocabulary characters count as one token per byte."""
        hypotheses = self.states[state]
        character = "" if symbol == END_OF_TEXT else chr(symbol)
        if character not in self._ranks:
            return START_STATE, hypotheses[-1][1] + len(character.encode())
        extended, started = [], []
        for hypothesis_id, tokens in hypotheses:
            if (hypothesis_id, character) not in self._advanced:
                self._advanced[hypothesis_id, character] = self._advance(
                    hypothesis_id, character
                )
            extended_id, started_id = self._advanced[hypothesis_id, character]
            if extended_id is not None:
                extended.append((extended_id, tokens))
            if started_id is not None:
                started.append((started_id, tokens + 1))
        emitted = min(tokens for _, tokens in extended + started)
        next_state = tuple(
            (hypothesis_id, tokens - emitted)
            for hypothesis_id, tokens in extended + started
        )
        state_id = self._state_numbers.setdefault(next_state, len(self.states))
        if state_id == len(self.states):
            self.states.append(next_state)
        return state_id, emitted

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition per lane via an open-addressing hash table. Return the next states and token counts."""
        if self._filled > len(self._keys) // 2:
            self._empty_table()
        keys = states << _SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _TABLE_BITS)).view(
            np.int64
        )
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            misses = probing[self._keys[slots[probing]] == _EMPTY_SLOT]
            for slot, key in dict(
                zip(slots[misses].tolist(), keys[misses].tolist())
            ).items():
                state, emitted = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                self._keys[slot], self._transitions[slot] = (
                    key,
                    state << _EMITTED_BITS | emitted,
                )
                self._filled += 1
            probing = probing[self._keys[slots[probing]] != keys[probing]]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        transitions = self._transitions[slots]
        return transitions >> _EMITTED_BITS, transitions & ((1 << _EMITTED_BITS) - 1)
