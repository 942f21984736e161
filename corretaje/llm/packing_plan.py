"""Compute a sequence packing plan from a histogram of piece lengths.

Implements the non-negative least-squares histogram packing of Krell et al. (2021). Its cost depends on the window size,
not on the number of pieces. If whole pieces would leave too much padding, the pieces of the emptiest sequences are
split to fill the space left in the others, and the resulting histogram is solved again.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil, floor, inf
from typing import NamedTuple

import numpy as np

# With more distinct lengths than this, the solver rounds them up into this many classes. The plan keeps exact lengths.
NUM_LENGTH_CLASSES = 256
# Maximum number of pieces per combination that the solver considers. The limit does not apply to residual pieces.
MAX_PACKING_DEPTH = 3


class Pack(NamedTuple):
    """A layout shared by `repeats` sequences: `content` holds (length, count) pairs and `room` is the free space."""

    room: int
    content: tuple[tuple[int, int], ...]
    repeats: int


class PackingPlan(NamedTuple):
    """The splits to apply to the pieces, and the packs that hold the resulting parts.

    `cuts` maps each tuple of part lengths to the number of pieces split that way. An unsplit piece has a single part.
    """

    window: int
    cuts: Counter[tuple[int, ...]]
    packs: list[Pack]

    @property
    def cut_lengths(self) -> list[int]:
        return sorted({sum(parts) for parts in self.cuts if len(parts) > 1})


def combinations(total: int, depth: int, sizes: list[int]) -> Iterator[tuple[int, ...]]:
    """Yield each combination, with replacement, of at most `depth` of the descending `sizes` that sums to `total`."""
    for index, size in enumerate(sizes):
        if size * depth < total:
            return
        if size == total:
            yield (size,)
        elif size < total:
            yield from (
                (size, *rest)
                for rest in combinations(total - size, depth - 1, sizes[index:])
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    tolerance = 1e-9 * np.abs(target).max(initial=0)
    for _ in range(3 * matrix.shape[1]):
        gradient = (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix
        gradient[passive_set] = 0
        if gradient[entering := gradient.argmax()] <= tolerance:
            break
        passive_set = np.append(passive_set, entering)
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-13 * np.eye(len(passive_set)), target @ columns
            )
            if not len(blocking := np.flatnonzero(unconstrained < 0)):
                solution[passive_set] = unconstrained
                break
            steps = current[blocking] / (current[blocking] - unconstrained[blocking])
            solution[passive_set] = (
                current + steps.min() * (unconstrained - current)
            ).clip(min=0)
            solution[passive_set[blocking[steps.argmin()]]] = 0
            passive_set = passive_set[solution[passive_set] > 0]
        if not solution[entering]:
            break
    return solution


def _solve_repeat_counts(
    histogram: Mapping[int, int], num_classes: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Return repeat counts for the combinations of length classes that exactly fill a window, highest count first."""
    candidates = list(
        combinations(num_classes, MAX_PACKING_DEPTH, sorted(histogram, reverse=True))
    )
    row_by_size = {size: row for row, size in enumerate(histogram)}
    matrix = np.zeros((len(row_by_size), len(candidates)), order="F")
    for column, sizes in enumerate(candidates):
        np.add.at(matrix[:, column], [row_by_size[size] for size in sizes], 1)
    # Weight long pieces more heavily: short residuals can fill gaps, whereas long ones cause padding.
    weights = np.sqrt(np.array(list(histogram)) / num_classes)
    repeats = non_negative_least_squares(
        matrix * weights[:, None], np.array(list(histogram.values())) * weights
    )
    return sorted(
        (
            (round(count), sizes)
            for count, sizes in zip(repeats, candidates)
            if round(count)
        ),
        reverse=True,
    )


def _drawn(
    supply: Counter, choices: list[range], repeats: int, window: int
) -> Iterator[Pack]:
    """Yield packs for up to `repeats` sequences, each consuming one piece from `supply` per range in `choices`."""
    while repeats:
        selected = Counter()
        for lengths in choices:
            length = next(
                (length for length in lengths if supply[length] > selected[length]),
                None,
            )
            if length is None:
                return
            selected[length] += 1
        count = min(
            repeats,
            *(
                supply[length] // per_sequence
                for length, per_sequence in selected.items()
            ),
        )
        supply.subtract(
            {length: per_sequence * count for length, per_sequence in selected.items()}
        )
        repeats -= count
        yield Pack(window - sum(selected.elements()), tuple(selected.items()), count)


def _fill_pack(packs: list[Pack], pack: Pack, length: int, num_pieces: int) -> int:
    """Add equal-length pieces to the sequences of `pack` and insert the resulting packs into the sorted `packs`.

    Every sequence that is filled receives the same number of pieces. Returns the total number of pieces placed.
    """
    free_space, content, repeats = pack
    per_sequence = min(free_space // length, num_pieces)
    num_filled = min(repeats, num_pieces // per_sequence)
    insort(
        packs,
        Pack(
            free_space - length * per_sequence,
            (*content, (length, per_sequence)),
            num_filled,
        ),
    )
    if content and num_filled < repeats:
        insort(packs, Pack(free_space, content, repeats - num_filled))
    return num_filled * per_sequence


def _best_fit_decreasing(
    packs: list[Pack], residuals: Counter, window: int
) -> list[Pack]:
    """Place residual pieces, longest first, where they leave the least free space. Equal sequences are batched."""
    packs = sorted(packs)
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            index = bisect_left(packs, (length,))
            remaining -= _fill_pack(
                packs,
                packs.pop(index) if index < len(packs) else Pack(window, (), remaining),
                length,
                remaining,
            )
    return packs


def plan_packs(histogram: Mapping[int, int], window: int) -> list[Pack]:
    """Return packs that hold exactly the pieces in the histogram, fullest first."""
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"Pieces must have 1 to {window} tokens")
    class_width = (
        ceil(window / NUM_LENGTH_CLASSES) if len(histogram) > NUM_LENGTH_CLASSES else 1
    )
    supply = Counter(histogram)
    class_counts = Counter()
    for length, count in sorted(histogram.items()):
        class_counts[ceil(length / class_width)] += count
    packs = []
    for repeats, sizes in _solve_repeat_counts(class_counts, window // class_width):
        packs += _drawn(
            supply,
            [range(size * class_width, (size - 1) * class_width, -1) for size in sizes],
            repeats,
            window,
        )
    return _best_fit_decreasing(packs, +supply, window)


def _record_split(cuts: Counter, length: int, split_at: int, count: int) -> None:
    """Record in `cuts` that `count` parts of the given length are split after `split_at` tokens."""
    while count:
        parts = next(parts for parts in cuts if length in parts)
        index = parts.index(length)
        num_split = min(count, cuts[parts])
        cuts[
            *parts[:index], split_at, length - split_at, *parts[index + 1 :]
        ] += num_split
        cuts[parts] -= num_split
        count -= num_split
        if not cuts[parts]:
            del cuts[parts]


def _compact_packs(
    packs: list[Pack], max_sequences: float, cuts: Counter
) -> list[Pack]:
    """Keep the fullest `max_sequences` sequences and redistribute the pieces of the others among them.

    A piece that fits nowhere is split to fill the largest free space.
    """
    compacted, residuals = [], Counter()
    for free_space, content, repeats in packs:
        if num_retained := min(repeats, max_sequences):
            compacted.append(Pack(free_space, content, num_retained))
        max_sequences -= num_retained
        for length, per_sequence in content:
            residuals[length] += per_sequence * (repeats - num_retained)
    for length in range(max(residuals, default=0), 0, -1):
        while residuals[length]:
            pack = compacted.pop(
                min(bisect_left(compacted, (length,)), len(compacted) - 1)
            )
            num_placed = _fill_pack(
                compacted, pack, min(length, pack.room), residuals[length]
            )
            residuals[length] -= num_placed
            if length > pack.room:
                _record_split(cuts, length, pack.room, num_placed)
                residuals[length - pack.room] += num_placed
    return compacted


def plan_sequences(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> PackingPlan:
    """Return a plan with a padding ratio of at most `max_padding`, or the lowest possible if that is infeasible."""
    if not 0 <= max_padding <= 1:
        raise ValueError("The share of padding must be from 0 to 1")
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = max(
        -(-total_tokens // window),
        floor(total_tokens / window / (1 - max_padding)) if max_padding < 1 else inf,
    )
    packs = plan_packs(histogram, window)
    cuts = Counter({(length,): count for length, count in sorted(histogram.items())})
    if sum(pack.repeats for pack in packs) > max_sequences:
        split_histogram = Counter()
        for _, content, repeats in _compact_packs(packs, max_sequences, cuts):
            for length, per_sequence in content:
                split_histogram[length] += per_sequence * repeats
        # Compact again, since rounding the new solution may exceed the limit by a few sequences.
        packs = _compact_packs(plan_packs(split_histogram, window), max_sequences, cuts)
    return PackingPlan(window, cuts, packs)
