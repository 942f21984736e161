"""Compare passages with all earlier documents that share their min-hashes, when the first such document did not match.

The input, `stretches`, holds runs of passages (doc, rank, start) with their `tokens` and a per-passage `undecided`
flag. Any passage can be a *source*, and an undecided one is also a *query*. Pairing all documents that contain a
frequent line would take quadratic time. The following steps avoid that without losing any pair that agrees on enough
min-hashes:

1. Blank out tokens that cannot match: in a query, those in no earlier document; in a source, those in no other
   document. Passages with too many blanks are dropped, including frequent lines surrounded by unique text.
2. Intersect the compact windows of the remaining runs for each combination of `agreeing` hash functions. This splits
   the runs into *excerpts*, in which all passages share a *signature* of those min-hashes.
3. Deduplicate the excerpts. Near duplicates that differ only in unique words are identical at this point.
4. Join queries to sources on signature, in tiles of bounded size. Bitmasks check 64 sources at a time for sufficient
   token overlap with a passage, and only those candidates are verified, each as a whole excerpt.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    lookup_sorted,
    from_binary,
    from_lists,
    sort_and_group,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
    to_lists,
)
from corretaje.llm.compact_windows import (
    MAX_HASH,
    PassageMatchConfig,
    cartesian_windows,
    consecutive_runs,
    match_passages,
    token_hashes,
)
from corretaje.llm.postings import (
    MAX_BUCKETS_PER_TASK,
    map_buckets,
    pack_records,
    packed_schema,
)
from corretaje.llm.tasks import Columns, map_batches, map_groups, collect_tiles
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step, materialized

TOKEN_DTYPE = np.dtype(np.int64)
# Half of a token's bits are enough to distinguish tokens when comparing two passages.
SHORT_TOKEN_DTYPE = np.dtype(np.uint32)
# Approximate number of queries, and of sources, per tile. Affects only the execution plan, not the result.
TILE = 1024

_BLANK = 0
_NO_TOKEN = 1 << 8 * SHORT_TOKEN_DTYPE.itemsize
_MASK_BITS = 64
_TOKENS_PER_BUCKET = 200_000
_EXCERPT_BATCH_SIZE = 4000

_OCCURRENCE_LAYOUT = {
    "token": np.int64,
    "rank": np.int64,
    "doc": np.int64,
    "is_shared": np.bool_,
}
_NOVEL_TOKEN_LAYOUT = {"mark": np.int64, "is_shared": np.bool_}
_RUN_SCHEMA = (
    "is_query boolean, doc long, rank long, start int, tokens binary, "
    "excerpts array<struct<signature:long,place:int,size:int,centre:int>>"
)


def _first_occurrences(
    tokens: np.ndarray, ranks: np.ndarray, docs: np.ndarray, is_shared: np.ndarray
) -> Columns:
    """Return each distinct token with its earliest (rank, doc) and whether it also occurs in another document."""
    order = np.argsort(tokens)
    offsets = run_offsets(tokens[order])
    group_starts = offsets[:-1]
    ranks = ranks[order]
    docs = docs[order]
    first_ranks = np.minimum.reduceat(ranks, group_starts)
    is_first = ranks == first_ranks[offsets_to_row_indices(offsets)]
    first_docs = np.minimum.reduceat(
        np.where(is_first, docs, np.iinfo(np.int64).max), group_starts
    )
    in_other_docs = (
        segment_sums(
            is_shared[order] | (docs != first_docs[offsets_to_row_indices(offsets)]),
            offsets,
        )
        > 0
    )
    return tokens[order[group_starts]], first_ranks, first_docs, in_other_docs


def _emit_occurrences(buckets: int, stretches: pa.RecordBatch) -> Iterator[Columns]:
    """Emit each distinct token once per batch, so that frequent tokens do not skew their buckets."""
    tokens, offsets = from_binary(stretches["tokens"], TOKEN_DTYPE)
    ranks, docs = (
        np.repeat(column, np.diff(offsets))
        for column in columns_to_numpy(stretches, "rank", "doc")
    )
    occurrences = _first_occurrences(tokens, ranks, docs, np.zeros(len(tokens), bool))
    yield pack_records(_OCCURRENCE_LAYOUT, occurrences[0] % buckets, *occurrences)


def _emit_novel_tokens(buckets: int, *holders: np.ndarray) -> Columns:
    """Emit a first-occurrence record for each token, bucketed by the earliest document that contains it."""
    tokens, _, docs, is_shared = _first_occurrences(*holders)
    return pack_records(
        _NOVEL_TOKEN_LAYOUT, docs % buckets, mix64(docs) + tokens, is_shared
    )


def _locate_excerpts(
    rule: PassageMatchConfig, tokens: np.ndarray, offsets: np.ndarray, margin: int
) -> pa.Array:
    """Return each token row's excerpts, padded by `margin` on both sides, with the position of their first min-hash."""
    centres = []
    for hashes in token_hashes(tokens, rule.hashes):
        hashes[tokens == _BLANK] = MAX_HASH
        rows, positions, starts, ends = cartesian_windows(hashes, offsets, rule.length)
        centres.append(np.repeat(offsets[rows] + positions, ends - starts))
    passages = concat_ranges(offsets[:-1], np.diff(offsets) - rule.length + 1)
    parts = []
    for combo_idx, combo in enumerate(combinations(centres, rule.agreeing)):
        run_bounds = run_offsets(*combo)
        signatures = np.full(len(run_bounds) - 1, combo_idx)
        for centre in combo:
            signatures = mix64(signatures + tokens[centre[run_bounds[:-1]]])
        parts.append(
            (
                passages[run_bounds[:-1]],
                np.diff(run_bounds),
                signatures,
                combo[0][run_bounds[:-1]],
            )
        )
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    run_starts, counts, signatures, centres = (column[order] for column in columns)

    rows = np.searchsorted(offsets, run_starts, side="right") - 1
    starts = np.maximum(run_starts - margin, offsets[rows])
    ends = np.minimum(run_starts + counts + rule.length - 1 + margin, offsets[rows + 1])
    positions = [
        column.astype(np.int32)
        for column in (starts - offsets[rows], ends - starts, centres - starts)
    ]
    excerpts = pa.StructArray.from_arrays(
        [signatures, *positions], ["signature", "place", "size", "centre"]
    )
    return to_lists(excerpts, np.searchsorted(run_starts, offsets))


def _filter_runs(rule: PassageMatchConfig, bucket: pa.Table) -> Iterator[Columns]:
    """Yield the query and source runs that can still match, given all runs and novel tokens of a bucket's documents."""
    stretches = bucket.filter(bucket["tokens"].is_valid())
    tokens, offsets = from_binary(stretches["tokens"], TOKEN_DTYPE)
    docs, ranks, starts = columns_to_numpy(stretches, "doc", "rank", "start")
    novel_keys, is_shared = (
        from_binary(bucket[name], dtype)[0]
        for name, dtype in _NOVEL_TOKEN_LAYOUT.items()
    )
    order = np.argsort(novel_keys)
    novel_idx = lookup_sorted(
        novel_keys[order], mix64(docs)[offsets_to_row_indices(offsets)] + tokens
    )
    is_seen = novel_idx < 0

    passages = concat_ranges(offsets[:-1], np.diff(offsets) - rule.length + 1)
    undecided = (
        from_binary(stretches["undecided"], bool)[0]
        & is_seen[passages]
        & is_seen[passages + rule.length - 1]
    )
    roles = [
        (True, is_seen, passages[undecided]),
        (False, is_seen | is_shared[order][novel_idx], passages),
    ]
    for is_query, can_match, candidates in roles:
        prefix_sums = lengths_to_offsets(can_match)
        is_viable = (
            prefix_sums[candidates + rule.length] - prefix_sums[candidates]
            >= rule.needed_overlap
        )
        if is_viable.any():
            run_starts, counts = consecutive_runs(candidates[is_viable], offsets)
            rows = np.searchsorted(offsets, run_starts, side="right") - 1
            sizes = counts + rule.length - 1
            masked = np.where(can_match, tokens, _BLANK)[
                concat_ranges(run_starts, sizes)
            ]
            bounds = lengths_to_offsets(sizes)
            short_tokens = to_binary(
                (masked | (masked != _BLANK)).astype(SHORT_TOKEN_DTYPE), bounds
            )
            excerpts = _locate_excerpts(
                rule,
                masked,
                bounds,
                0 if is_query else rule.length - rule.needed_overlap,
            )
            locations = (
                docs[rows],
                ranks[rows],
                starts[rows] + run_starts - offsets[rows],
            )
            yield np.full(len(rows), is_query), *locations, short_tokens, excerpts


@materialized
def _find_candidate_runs(stretches: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find runs that can still match, by shuffling packed tokens by value and then their first occurrences by doc."""
    n_tokens = (
        stretches.agg(F.sum(F.col("end") - F.col("start") + rule.length)).first()[0]
        or 1
    )
    buckets = ceil(n_tokens / _TOKENS_PER_BUCKET)
    shuffle_partitions = int(
        stretches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(
        ceil(buckets / MAX_BUCKETS_PER_TASK), min(buckets, shuffle_partitions)
    )
    occurrences = map_batches(
        stretches,
        partial(_emit_occurrences, buckets),
        packed_schema(_OCCURRENCE_LAYOUT),
    )
    novel_tokens = map_buckets(
        occurrences,
        _OCCURRENCE_LAYOUT,
        partial(_emit_novel_tokens, buckets),
        packed_schema(_NOVEL_TOKEN_LAYOUT),
        n_tasks,
    )
    bucketed = stretches.withColumn("bucket", F.pmod("doc", F.lit(buckets)))
    combined = bucketed.unionByName(
        materialize_step(novel_tokens), allowMissingColumns=True
    )
    return map_groups(
        combined, "bucket", partial(_filter_runs, rule), _RUN_SCHEMA, n_tasks
    )


def _passage_masks(
    token_masks: np.ndarray, passages: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Reduce per-token source bitmasks to a per-passage bitmask of the sources with enough token overlap."""
    misses_exceed = np.zeros(
        (rule.length - rule.needed_overlap + 1, len(passages)), np.uint64
    )
    for position in range(rule.length):
        missing = ~token_masks[passages + position]
        misses_exceed[1:] |= misses_exceed[:-1] & missing
        misses_exceed[0] |= missing
    return ~misses_exceed[-1]


class _TileSide:
    """Flattened arrays for one side (queries or sources) of a batch of tiles."""

    def __init__(self, lists: pa.Array):
        self.entries, self.offsets = from_lists(lists)
        self.tiles = offsets_to_row_indices(self.offsets)
        self.ranks, self.docs, self.centres = columns_to_numpy(
            self.entries, "rank", "doc", "centre"
        )
        self.tokens, self.bounds = from_binary(
            self.entries.field("tokens"), SHORT_TOKEN_DTYPE
        )
        self.sizes = np.diff(self.bounds)

    def keyed(self, excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token positions of the given excerpts and a composite (tile, token) key for each."""
        positions = concat_ranges(self.bounds[excerpts], self.sizes[excerpts])
        return (
            positions,
            np.repeat(self.tiles[excerpts], self.sizes[excerpts]) * _NO_TOKEN
            + self.tokens[positions],
        )


def _count_earlier_sources(queries: _TileSide, sources: _TileSide) -> np.ndarray:
    """Count, for each query, the sources in its tile that precede its latest document. Sources must be sorted."""
    # The sort is stable, so a query comes before the sources of the same document.
    sort_keys = (
        (queries.docs, sources.docs),
        (queries.ranks, sources.ranks),
        (queries.tiles, sources.tiles),
    )
    order = np.lexsort([np.concatenate(key) for key in sort_keys])
    is_source = order >= len(queries.docs)
    counts = np.zeros_like(queries.tiles)
    counts[order[~is_source]] = np.cumsum(is_source)[~is_source]
    return counts - sources.offsets[queries.tiles]


def _token_masks(
    queries: _TileSide, query_idx: np.ndarray, sources: _TileSide, block_start: int
) -> np.ndarray:
    """Return, per token of the selected queries, a bitmask of which of the tile's next 64 sources contain it."""
    tiles = np.unique(queries.tiles[query_idx])
    counts = (np.diff(sources.offsets)[tiles] - block_start).clip(max=_MASK_BITS)
    block = concat_ranges(sources.offsets[tiles] + block_start, counts)
    bits = np.repeat(
        np.uint64(1) << concat_ranges(np.zeros_like(counts), counts).astype(np.uint64),
        sources.sizes[block],
    )
    _, source_keys = sources.keyed(block)
    order, group_offsets = sort_and_group(source_keys)
    key_masks = np.append(
        np.bitwise_or.reduceat(bits[order], group_offsets[:-1]), np.uint64(0)
    )
    positions, query_keys = queries.keyed(query_idx)
    masks = np.zeros(len(queries.tokens), np.uint64)
    masks[positions] = key_masks[
        lookup_sorted(source_keys[order[group_offsets[:-1]]], query_keys)
    ] * (queries.tokens[positions] != _BLANK)
    return masks


def _match_aligned_passages(
    rule: PassageMatchConfig,
    queries: _TileSide,
    passages: np.ndarray,
    sources: _TileSide,
    source_idx: np.ndarray,
) -> np.ndarray:
    """Return whether each passage has a near duplicate in its candidate source, after aligning them on the min-hash."""
    query_idx = np.searchsorted(queries.bounds, passages, side="right") - 1
    pairs, pair_idx = np.unique(
        query_idx * len(sources.docs) + source_idx, return_inverse=True
    )
    (left, right), margin = (
        np.divmod(pairs, len(sources.docs)),
        rule.length - rule.needed_overlap,
    )
    sizes = queries.sizes[left] + 2 * margin

    def align_tokens(
        side: _TileSide, excerpts: np.ndarray, fill_value: int
    ) -> np.ndarray:
        starts = side.bounds[excerpts]
        positions = concat_ranges(
            starts + side.centres[excerpts] - queries.centres[left] - margin, sizes
        )
        in_bounds = (positions >= np.repeat(starts, sizes)) & (
            positions < np.repeat(side.bounds[excerpts + 1], sizes)
        )
        tokens = side.tokens.take(positions, mode="clip").astype(np.int64)
        return np.where(in_bounds & (tokens != _BLANK), tokens, fill_value)

    query_tokens = align_tokens(queries, left, _NO_TOKEN)
    source_tokens = align_tokens(sources, right, _NO_TOKEN + 1)
    offsets = lengths_to_offsets(sizes)
    is_match = match_passages(
        query_tokens, offsets, source_tokens, offsets, rule.length, rule.needed_overlap
    )
    return is_match[
        lengths_to_offsets(sizes - rule.length + 1)[pair_idx]
        + margin
        + passages
        - queries.bounds[query_idx]
    ]


def _find_earliest_sources(
    rule: PassageMatchConfig, queries: _TileSide, sources: _TileSide
) -> Columns:
    """Return each query's runs of passages that share an earliest matching source in the tile, with that source."""
    counts = queries.sizes - rule.length + 1
    passages = concat_ranges(queries.bounds[:-1], counts)
    query_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    n_earlier = _count_earlier_sources(queries, sources)[query_idx]
    matches = np.full(len(passages), -1)
    for block_start in range(0, n_earlier.max(), _MASK_BITS):
        if not len(rows := np.flatnonzero((matches < 0) & (n_earlier > block_start))):
            break
        masks = _token_masks(queries, np.unique(query_idx[rows]), sources, block_start)
        candidates = ~np.uint64(0) >> (_MASK_BITS + block_start - n_earlier[rows]).clip(
            min=0
        ).astype(np.uint64)
        candidates &= masks[passages[rows]] & masks[passages[rows] + rule.length - 1]
        rows = rows[candidates > 0]
        candidates = candidates[candidates > 0]
        candidates &= _passage_masks(masks, passages[rows], rule)
        while candidates.any():
            rows = rows[candidates > 0]
            candidates = candidates[candidates > 0]
            lowest_bit = candidates & -candidates
            source_idx = (
                sources.offsets[queries.tiles[query_idx[rows]]]
                + block_start
                + np.bitwise_count(lowest_bit - np.uint64(1))
            )
            is_match = _match_aligned_passages(
                rule, queries, passages[rows], sources, source_idx
            )
            matches[rows[is_match]] = source_idx[is_match]
            candidates = (candidates ^ lowest_bit) * ~is_match
    run_bounds = run_offsets(query_idx, matches)
    run_starts = run_bounds[:-1][matches[run_bounds[:-1]] >= 0]
    sizes = np.diff(run_bounds)[matches[run_bounds[:-1]] >= 0]
    starts = passages[run_starts] - queries.bounds[query_idx[run_starts]]
    query_ids = queries.entries.field("query").take(query_idx[run_starts])
    return (
        query_ids,
        starts,
        starts + sizes,
        sources.ranks[matches[run_starts]],
        sources.docs[matches[run_starts]],
    )


def _compare_tiles(
    rule: PassageMatchConfig, tiles: pa.RecordBatch
) -> Iterator[Columns]:
    sizes = sum(lists.value_lengths().to_numpy() for lists in tiles.columns)
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // _EXCERPT_BATCH_SIZE)
    for tile_slice in map(slice, bounds, bounds[1:]):
        yield _find_earliest_sources(
            rule,
            _TileSide(tiles["queries"][tile_slice]),
            _TileSide(tiles["sources"][tile_slice]),
        )


def _excerpt_tokens() -> Column:
    width = SHORT_TOKEN_DTYPE.itemsize
    return F.substring("tokens", F.col("place") * width + 1, F.col("size") * width)


def _select_sources(
    runs: DataFrame, queries: DataFrame, doc_order: Column
) -> DataFrame:
    """Return the earliest occurrence of each distinct excerpt whose signature appears in a later query.

    Excerpts are filtered before their tokens are joined back, so tokens are never sliced out for the others.
    """
    last_queries = queries.groupBy("signature").agg(F.max(doc_order).alias("last"))
    excerpts = runs.select("doc", "rank", "start", F.inline("excerpts"))
    candidates = attach(
        excerpts,
        last_queries,
        ["signature"],
        "left_semi",
        where=doc_order < F.col("last"),
    )
    with_tokens = candidates.join(
        runs.select("doc", "start", "tokens"), ["doc", "start"]
    ).withColumn("tokens", _excerpt_tokens())
    deduplicated = with_tokens.groupBy("signature", "centre", "tokens").agg(
        F.min(doc_order).alias("first")
    )
    return materialize_step(
        deduplicated.select("signature", "centre", "tokens", "first.*")
    )


@materialized
def contested_repeats(stretches: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return intervals (doc, start, end) of undecided passages with an exact or near match in an earlier document."""
    runs = _find_candidate_runs(stretches, rule)
    doc_order = F.struct("rank", "doc")
    excerpts = (
        runs.where("is_query")
        .select("*", F.inline("excerpts"))
        .withColumn("tokens", _excerpt_tokens())
    )
    query_excerpts = excerpts.withColumn("query", F.xxhash64("signature", "tokens"))
    deduplicated = query_excerpts.groupBy("query", "signature", "centre", "tokens").agg(
        F.max(doc_order).alias("last")
    )
    queries = materialize_step(
        deduplicated.select("query", "signature", "centre", "tokens", "last.*")
    )
    sources = _select_sources(runs.where("NOT is_query"), queries, doc_order)

    entry_cols = ["rank", "doc", "centre", "tokens"]
    tiles = attach(
        collect_tiles(
            queries, ["signature"], F.struct("query", *entry_cols), TILE, "queries"
        ),
        collect_tiles(sources, ["signature"], F.struct(*entry_cols), TILE, "sources"),
        ["signature"],
        "inner",
    )
    schema = "query long, low int, high int, rank long, doc long"
    matches = map_batches(
        tiles.drop("signature"), partial(_compare_tiles, rule), schema
    )
    earliest = matches.groupBy("query", "low", "high").agg(
        F.min(doc_order).alias("source")
    )
    duplicates = attach(
        query_excerpts, earliest, ["query"], "inner", where=F.col("source") < doc_order
    )
    start, end = (
        F.col("start") + F.col("place") + F.col(name) for name in ("low", "high")
    )
    return duplicates.select("doc", start.alias("start"), end.alias("end"))
