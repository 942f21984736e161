"""Group spelling variants by mapping each word to a much more frequent word at edit distance one.

An edit inserts, deletes or substitutes one letter, so the letter-count vectors of neighbouring words have an L1
distance of at most two. For each word length, a k-d tree partitions the vectors into cells. A word is indexed in one
cell (as a *resident*) and queries every cell in range (as a *visitor*), for its own length and the next shorter one.
Spark joins the two sides in tiles of bounded size, where a second range search generates candidate pairs and their edit
distance is verified. Pairs are aggregated within each task and are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.functions.text import ascii_lower
from corretaje.llm.arrays import (
    columns_to_numpy,
    lookup_sorted,
    sort_and_group,
    lengths_to_offsets,
    run_offsets,
    make_salts,
    concat_ranges,
    to_strings,
)
from corretaje.llm.kd_trees import (
    KdTree,
    Planes,
    build_covering_tree,
    letter_counts,
    range_search,
    build_tight_tree,
)
from corretaje.llm.tasks import Columns, map_batches, collect_tiles
from corretaje.operators.forest import aggregate_hierarchy
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step

# ASCII and Latin-1 letters.
LETTER_PATTERN = "[A-Za-z\u00c0-\u00ff]"
MIN_LENGTH = 5

# Target number of words per cell and per tile side. These two settings affect only the plan, not the result.
CELL_WORDS = 50_000
SAMPLED_WORDS = 200_000

# Longer words are rare, and excluding them bounds the sample's size in bytes. They get a single cell per length.
_MAX_SAMPLED_LENGTH = 64
_WORDS_PER_BATCH = 50_000
_LETTERS_PER_BATCH = 200_000

_CellsByLength = dict[int, tuple[Planes, KdTree]]
_IndexPairs = tuple[np.ndarray, np.ndarray]


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return (doc_id, word) for each run of at least `min_length` letters, lowercasing A-Z. Null texts are skipped."""
    words = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", ascii_lower("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 3
) -> DataFrame:
    """Return (word, n) for words with at least `min_length` code points and `min_count` rows, counting duplicates."""
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.where(F.col("n") >= min_count)


def _to_code_points(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer("".join(to_strings(words)).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


def _letter_counts_by_length(
    words: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, row indices, letter-count vectors) for each word length."""
    lengths = words["length"].to_numpy()
    order, offsets = sort_and_group(lengths)
    for start, end in pairwise(offsets):
        rows = order[start:end]
        yield int(lengths[rows[0]]), rows, letter_counts(
            _to_code_points(words["word"].take(rows))
        )


def _fit_cells(words: DataFrame) -> _CellsByLength:
    """Fit a k-d tree for each length that needs multiple cells, using a sample of about SAMPLED_WORDS words."""
    fraction = min(SAMPLED_WORDS / max(words.count(), 1), 1)
    is_sampled = (F.xxhash64("word") / 2.0**64 + 0.5 <= fraction) & (
        F.col("length") <= _MAX_SAMPLED_LENGTH
    )
    cells, leaf_size = {}, ceil(CELL_WORDS * fraction)
    for length, _, vectors in _letter_counts_by_length(
        words.where(is_sampled).toArrow()
    ):
        if len(vectors) > leaf_size:
            planes = Planes.dividing(vectors)
            cells[length] = planes, build_covering_tree(
                np.sort(planes.points(vectors)), leaf_size
            )
    return cells


class _AnagramIndex:
    """Groups words that map to the same point into anagram classes, and indexes the points in a k-d tree."""

    def __init__(self, points: np.ndarray):
        self._order, offsets = sort_and_group(points)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self.tree = build_tight_tree(points[self._order[self._starts]])
        self.class_of = np.searchsorted(points[self._order[self._starts]], points)

    def members(
        self, class_ids: np.ndarray, match_ids: np.ndarray
    ) -> Iterator[_IndexPairs]:
        """Expand (class, match) pairs into one (word index, match) pair per word in the class."""
        for rows, positions in _expand_ranges(
            self._starts[class_ids], self._sizes[class_ids], _WORDS_PER_BATCH
        ):
            yield self._order[positions], match_ids[rows]


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int
) -> Iterator[_IndexPairs]:
    """Yield (range index, position) for every position in the ranges, in batches of about `batch_size`."""
    for first, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // batch_size)
    ):
        yield np.repeat(np.arange(first, end), sizes[first:end]), concat_ranges(
            starts[first:end], sizes[first:end]
        )


def _find_cells_in_range(
    cells: _CellsByLength, length: int, vectors: np.ndarray, surplus: int, deficit: int
) -> Iterator[_IndexPairs]:
    if length not in cells:
        yield np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        return
    planes, tree = cells[length]
    anagrams = _AnagramIndex(planes.points(vectors))
    for pairs in range_search(anagrams.tree, tree, surplus, deficit):
        yield from anagrams.members(*pairs)


def _route_to_cells(cells: Broadcast, words: pa.RecordBatch) -> Iterator[Columns]:
    """Route each word to its own cell and to the cells it must query for substitutions and deletions."""
    for length, rows, vectors in _letter_counts_by_length(words):
        for target_length, surplus, deficit in [
            (length, 0, 0),
            (length, 1, 1),
            (length - 1, 1, 0),
        ]:
            for members, leaves in _find_cells_in_range(
                cells.value, target_length, vectors, surplus, deficit
            ):
                yield target_length << 32 | leaves, np.full(
                    len(leaves), surplus > 0
                ), *words.take(rows[members]).columns


def is_one_edit_apart(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check row by row whether one substitution, or one deletion if the candidate is shorter, gives the candidate."""
    size = candidates.shape[1]
    if words.shape[1] == size:
        return np.count_nonzero(words != candidates, axis=1) == 1
    prefix_matches = np.logical_and.accumulate(words[:, :size] == candidates, axis=1)
    return (prefix_matches | (words[:, 1:] == candidates)).all(axis=1)


def _blocking_keys(code_points: np.ndarray, size: int) -> list[np.ndarray]:
    """Hash each word with each third of `size` letters removed in turn. One edit leaves at least one hash unchanged."""
    thirds = pairwise(size * third // 3 for third in range(4))
    extra_length = code_points.shape[1] - size
    remainders = (
        np.delete(code_points, slice(start, end + extra_length), axis=1)
        for start, end in thirds
    )
    return [remainder @ make_salts(remainder.shape[1]) for remainder in remainders]


class _KeyIndex:
    def __init__(self, keys: np.ndarray):
        self._order, self._offsets = sort_and_group(keys)
        self._keys = keys[self._order[self._offsets[:-1]]]

    def matches(self, query_keys: np.ndarray, batch_size: int) -> Iterator[_IndexPairs]:
        """Yield (query index, row index) for every row that matches a query key."""
        positions = lookup_sorted(self._keys, query_keys)
        matched = np.flatnonzero(positions >= 0)
        starts = self._offsets[positions[matched]]
        ends = self._offsets[positions[matched] + 1]
        for rows, members in _expand_ranges(starts, ends - starts, batch_size):
            yield matched[rows], self._order[members]


def find_near_pairs(words: np.ndarray, candidates: np.ndarray) -> Iterator[_IndexPairs]:
    """Yield the distinct index pairs of `words` and `candidates` that are one edit apart.

    Candidates must be the same length as the words or one letter shorter. The k-d trees match anagram classes. Within
    a pair of classes, a word is verified only against candidates that share two of its thirds, which avoids quadratic
    time on large classes.
    """
    vectors = letter_counts(words), letter_counts(candidates)
    planes = Planes.dividing(np.concatenate(vectors))
    left_index, right_index = (_AnagramIndex(planes.points(side)) for side in vectors)
    left_keys, right_keys = (
        _blocking_keys(side, candidates.shape[1]) for side in (words, candidates)
    )
    key_indexes = [_KeyIndex(keys + right_index.class_of) for keys in right_keys]
    batch_size = ceil(_LETTERS_PER_BATCH / words.shape[1])

    for class_pairs in range_search(
        left_index.tree, right_index.tree, 1, int(words.shape[1] == candidates.shape[1])
    ):
        for members, right_classes in left_index.members(*class_pairs):
            for third, key_index in enumerate(key_indexes):
                for rows, right in key_index.matches(
                    left_keys[third][members] + right_classes, batch_size
                ):
                    left = members[rows]
                    is_new = is_one_edit_apart(
                        words.take(left, axis=0), candidates.take(right, axis=0)
                    )
                    for earlier in range(third):
                        is_new &= left_keys[earlier][left] != right_keys[earlier][right]
                    yield left[is_new], right[is_new]


def _search_tiles(tiles: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each word's neighbour count and best neighbour per tile. Tiles are sorted, so the lowest index is best."""
    for visitors, residents in zip(tiles["visitors"], tiles["residents"]):
        sides = visitors.values, residents.values
        code_points = [_to_code_points(side.field("word")) for side in sides]
        # For equal lengths, emit only visitors: each resident gets its results when it is routed as a visitor.
        output_sides = (
            (0,) if code_points[0].shape[1] == code_points[1].shape[1] else (0, 1)
        )
        counts = [np.zeros(len(sides[side]), np.int64) for side in output_sides]
        best = [
            np.full(len(sides[side]), len(sides[1 - side])) for side in output_sides
        ]
        for pairs in find_near_pairs(*code_points):
            for side in output_sides:
                np.add.at(counts[side], pairs[side], 1)
                np.minimum.at(best[side], pairs[side], pairs[1 - side])
        for side in output_sides:
            rows = np.flatnonzero(counts[side])
            neighbours = sides[1 - side].take(best[side][rows])
            yield sides[side].field("word").take(rows), counts[side][
                rows
            ], *columns_to_numpy(neighbours, "rarity", "word")


def _aggregate_neighbours(words: DataFrame) -> DataFrame:
    """Return `n_near` and the `best` neighbour, with its `rarity` (negated count), for each `word` with neighbours."""
    cells = words.sparkSession.sparkContext.broadcast(_fit_cells(words))
    schema = "cell long, is_visit boolean, word string, n long, length int"
    routed = materialize_step(
        map_batches(words, partial(_route_to_cells, cells), schema)
    )
    entry = F.struct((-F.col("n")).alias("rarity"), "word")
    visitors = collect_tiles(
        routed.where("is_visit"), ["cell", "length"], entry, CELL_WORDS, "visitors"
    )
    residents = collect_tiles(
        routed.where("NOT is_visit"), ["cell"], entry, 2 * CELL_WORDS, "residents"
    )
    tiles = attach(visitors, residents, ["cell"], "inner")
    tile_results = map_batches(
        tiles, _search_tiles, "word string, n_near long, rarity long, near string"
    )
    best = F.min(F.struct("rarity", F.col("near").alias("word"))).alias("best")
    return tile_results.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def group_variants(vocabulary: DataFrame, ratio: float = 2) -> DataFrame:
    """Map each word of a vocabulary (word, n) to its canonical spelling.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. Returns one row
    per word with:

    - `form` and `form_n`: the most frequent neighbour (ties broken by code-point order) and its count; both are null
      unless that count is at least `ratio` times the word's own;
    - `root`: the end of the chain of `form` links, or the word itself if `form` is null;
    - `n` and `n_near`: the word's count and its number of neighbours.

    Counts of duplicate words are summed. Null or empty words and words without a positive count are dropped. Words may
    have any length and contain any characters. Other columns are ignored, and empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must be above 1, or two words could be each other's form"
        )
    word_counts = (
        vocabulary.groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .withColumn("length", F.length("word"))
    )
    words = materialize_step(
        word_counts.where((F.col("length") > 0) & (F.col("n") > 0))
    )
    form = F.when(-F.col("best.rarity") >= ratio * F.col("n"), F.col("best"))
    nodes = words.join(_aggregate_neighbours(words), "word", "left").select(
        F.col("word").alias("node"),
        form["word"].alias("parent"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-form["rarity"]).alias("form_n"),
    )
    variants = aggregate_hierarchy(nodes).withColumnsRenamed(
        {"node": "word", "parent": "form"}
    )
    return variants.select("word", "form", "root", "n", "n_near", "form_n")
