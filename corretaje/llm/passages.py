"""Remove passages that duplicate an earlier document, exactly or approximately, using compact windows.

The tokens are word shingles. The method follows Peng, Wang and Deng (2023):

1. For each of a few hash functions, a Cartesian tree groups a document's passages into windows that share a min-hash.
2. Each window is matched to the earliest window with that min-hash, so a passage in n documents yields n matches.
3. An interval join finds the passages for which enough hash functions agree on the source document and offset.
4. Candidates are verified against the source. Texts are split into token pages, so row size stays bounded.

Identical texts are deduplicated into one *doc*, ranked by its smallest id, so exact copies skip all of these steps.

A passage can be matched to an even earlier document that contains only part of it, instead of to its first occurrence.
Such *contested* passages are also compared with their other occurrences, so this hides no exact or near duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    from_binary,
    from_lists,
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
    PassageMatchConfig,
    cartesian_windows,
    consecutive_runs,
    split_at_page_boundaries,
    find_overlaps,
    match_passages,
    token_hashes,
)
from corretaje.llm.contested_passages import (
    SHORT_TOKEN_DTYPE,
    TOKEN_DTYPE,
    contested_repeats,
)
from corretaje.llm.postings import (
    BucketPartitioner,
    map_buckets,
    pack_records,
    packed_schema,
    profile_corpus,
)
from corretaje.llm.tasks import (
    Columns,
    nest_row,
    apply_text_udf,
    map_batches,
    map_groups,
    map_text_slices,
    iter_text_slices,
    unnest_row,
)
from corretaje.llm.words import hash_shingles, find_word_spans
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize_step, materialized

# Number of consecutive passages whose tokens are stored in one page.
PAGE_SIZE = 256

_PAGE_BATCH_SIZE = 400
_MAX_RANK = np.iinfo(np.int64).max
_MAX_POSITION = np.iinfo(np.int32).max
_WINDOW_LAYOUT = {
    "shingle": np.int64,
    "function": np.uint8,
    "doc": np.int64,
    "rank": np.int64,
    "centre": np.int32,
    "lead": np.uint16,
    "width": np.uint16,
}
_REMOVAL_SCHEMA = "text string, words long, spans array<struct<start:long,end:long>>"


def _min_rank_rows(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of one minimum-rank row for each key."""
    order = np.lexsort((ranks, keys))
    return np.sort(order[run_offsets(keys[order])[:-1]])


def _emit_windows(
    routing: BucketPartitioner, rule: PassageMatchConfig, batch: pa.RecordBatch
) -> Columns:
    batch = batch.take(_min_rank_rows(*columns_to_numpy(batch, "row_key", "doc_id")))
    tokens, offsets = hash_shingles(batch["text"], rule.shingle_words)
    windows = [
        cartesian_windows(hashes, offsets, rule.length)
        for hashes in token_hashes(tokens, rule.hashes)
    ]
    functions = np.repeat(np.arange(rule.hashes), [len(rows) for rows, *_ in windows])
    rows, centres, starts, ends = map(np.concatenate, zip(*windows))
    docs, ranks = (
        column[rows] for column in columns_to_numpy(batch, "row_key", "doc_id")
    )
    min_tokens = tokens[offsets[rows] + centres]
    buckets = routing.bucket_of(min_tokens, docs)
    return pack_records(
        _WINDOW_LAYOUT,
        buckets,
        min_tokens,
        functions,
        docs,
        ranks,
        centres,
        centres - starts,
        ends - starts,
    )


def _filter_shared_windows(
    routing: BucketPartitioner, least, functions, docs, ranks, centres, leads, widths
) -> Columns:
    """Return a bucket's distinct windows that another document may share, as unpacked rows. Most are filtered out."""
    shared = routing.maybe_shared(least, docs)
    min_hashes = least[shared] + functions[shared]
    distinct = _min_rank_rows(
        mix64(mix64(min_hashes ^ docs[shared]) + centres[shared]), ranks[shared]
    )
    rows = shared[distinct]
    starts = centres[rows] - leads[rows]
    return (
        min_hashes[distinct],
        docs[rows],
        ranks[rows],
        centres[rows],
        starts,
        starts + widths[rows],
    )


def _match_windows(
    texts: DataFrame, routing: BucketPartitioner, rule: PassageMatchConfig
) -> DataFrame:
    """Return windows whose min-hash occurs in several docs, with the earliest doc (`source`) and offset (`shift`)."""
    packed = map_text_slices(
        texts, partial(_emit_windows, routing, rule), packed_schema(_WINDOW_LAYOUT)
    )
    schema = "min_hash long, doc long, rank long, centre int, start int, end int"
    windows = materialize_step(
        map_buckets(
            packed,
            _WINDOW_LAYOUT,
            partial(_filter_shared_windows, routing),
            schema,
            routing.tasks,
        )
    )
    first_windows = (
        windows.groupBy("min_hash")
        .agg(
            F.min(F.struct("rank", "doc", "centre")).alias("first"),
            (F.min("doc") != F.max("doc")).alias("is_shared"),
            (F.count("*") > 2).alias("contested"),
        )
        .where("is_shared")
    )
    shift = F.col("first.centre") - F.col("centre")
    shared = attach(windows.drop("rank"), first_windows, ["min_hash"], "inner")
    return shared.select(
        "doc",
        "start",
        "end",
        F.col("first.doc").alias("source"),
        shift.alias("shift"),
        "contested",
    )


def _join_intervals(rule: PassageMatchConfig, matches: pa.Table) -> Iterator[Columns]:
    """Yield candidate intervals, split at the page boundaries of both sides. Contested intervals have a null source.

    If two passages share enough min-hashes but the later one is not matched to the earlier one, a third window must
    have one of those min-hashes. Both passages are therefore marked as contested.
    """
    docs, starts, ends, sources, shifts, contested = columns_to_numpy(
        matches, *matches.column_names
    )
    cross_doc = np.flatnonzero((sources != docs) & (ends + shifts > 0))
    contested = np.flatnonzero(contested)

    join_keys = [column[cross_doc] for column in (docs, sources, shifts)]
    rows, low, high = find_overlaps(
        join_keys,
        starts[cross_doc].clip(min=-shifts[cross_doc]),
        ends[cross_doc],
        rule.agreeing,
    )
    parts, low, high = split_at_page_boundaries(
        low, high, shifts[cross_doc[rows]], PAGE_SIZE
    )
    subparts, low, high = split_at_page_boundaries(
        low, high, np.zeros_like(low), PAGE_SIZE
    )
    rows = cross_doc[rows[parts[subparts]]]
    yield docs[rows], low, high, sources[rows], low + shifts[rows]

    shared = find_overlaps([docs], starts, ends, rule.agreeing)
    rows, low, high = find_overlaps(
        [docs[contested]], starts[contested], ends[contested], 1
    )
    union_rows, low, high = map(
        np.concatenate, zip(shared, (contested[rows], low, high))
    )
    rows, low, high = find_overlaps([docs[union_rows]], low, high, 2)
    parts, low, high = split_at_page_boundaries(
        low, high, np.zeros_like(low), PAGE_SIZE
    )
    yield docs[union_rows[rows[parts]]], low, high, pa.nulls(len(low)), pa.nulls(
        len(low)
    )


@materialized
def _find_candidate_intervals(
    texts: DataFrame, routing: BucketPartitioner, rule: PassageMatchConfig
) -> DataFrame:
    schema = "doc long, start int, end int, source long, source_start int"
    return map_groups(
        _match_windows(texts, routing, rule),
        "doc",
        partial(_join_intervals, rule),
        schema,
    )


def _page_index(position_col: str) -> Column:
    return (F.col(position_col) / PAGE_SIZE).cast("int")


def _split_into_pages(
    rule: PassageMatchConfig, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for texts in (batch[part] for part in iter_text_slices(batch["text"])):
        tokens, offsets = hash_shingles(texts["text"], rule.shingle_words)
        for is_source, column, dtype in [
            (False, "own_pages", TOKEN_DTYPE),
            (True, "source_pages", SHORT_TOKEN_DTYPE),
        ]:
            pages, page_offsets = from_lists(texts[column])
            rows = offsets_to_row_indices(page_offsets)
            starts = offsets[rows] + pages.to_numpy() * PAGE_SIZE
            sizes = (offsets[rows + 1] - starts).clip(0, PAGE_SIZE + rule.length - 1)
            page_tokens = to_binary(
                tokens[concat_ranges(starts, sizes)].astype(dtype),
                lengths_to_offsets(sizes),
            )
            yield np.full(len(rows), is_source), texts["row_key"].take(rows), texts[
                "doc_id"
            ].take(rows), pages, page_tokens


def _build_pages(
    texts: DataFrame, candidates: DataFrame, rule: PassageMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the token pages that contain the candidates and the token pages that contain their sources."""
    own_refs = candidates.select(
        F.col("doc").alias("row_key"),
        _page_index("start").alias("own"),
        F.lit(None).alias("source"),
    )
    source_refs = candidates.where(F.isnotnull("source")).select(
        "source", F.lit(None), _page_index("source_start")
    )
    page_sets = [
        F.collect_set(side).alias(f"{side}_pages") for side in ("own", "source")
    ]
    required_pages = own_refs.union(source_refs).groupBy("row_key").agg(*page_sets)
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("doc_id"))
    required_texts = (
        texts.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .join(required_pages, "row_key")
    )
    schema = "is_source boolean, doc long, rank long, page int, tokens binary"
    pages = materialize_step(
        map_batches(required_texts, partial(_split_into_pages, rule), schema)
    )
    return pages.where("NOT is_source").drop("is_source"), pages.where(
        "is_source"
    ).select("doc", "page", "tokens")


def _verify_pages(rule: PassageMatchConfig, pages: pa.RecordBatch) -> Iterator[Columns]:
    docs, ranks, page_indices = columns_to_numpy(pages, "doc", "rank", "page")
    tokens, offsets = from_binary(pages["tokens"], TOKEN_DTYPE)
    checks, check_offsets = from_lists(pages["checks"])
    positions, counts = columns_to_numpy(checks, "place", "count")
    positions = positions + offsets[offsets_to_row_indices(check_offsets)]
    has_source = checks.field("source_tokens").is_valid().to_numpy(zero_copy_only=False)

    sizes = counts[has_source] + rule.length - 1
    own_tokens = tokens[concat_ranges(positions[has_source], sizes)].astype(
        SHORT_TOKEN_DTYPE
    ), lengths_to_offsets(sizes)
    source_tokens = from_binary(
        checks.field("source_tokens").filter(has_source), SHORT_TOKEN_DTYPE
    )
    checked, (is_duplicate, is_exact) = concat_ranges(
        positions[has_source], counts[has_source]
    ), np.zeros((2, len(tokens)), bool)
    is_duplicate[
        checked[
            match_passages(
                *own_tokens, *source_tokens, rule.length, rule.needed_overlap
            )
        ]
    ] = True
    is_exact[
        checked[match_passages(*own_tokens, *source_tokens, rule.length, rule.length)]
    ] = True

    def build_intervals(
        run_starts: np.ndarray, widths: np.ndarray, *extra_columns: pa.Array
    ) -> Columns:
        rows = np.searchsorted(offsets, run_starts, side="right") - 1
        starts = run_starts - offsets[rows] + page_indices[rows] * PAGE_SIZE
        return docs[rows], ranks[rows], starts, starts + widths, *extra_columns

    run_starts, widths = consecutive_runs(np.flatnonzero(is_duplicate), offsets)
    yield build_intervals(
        run_starts, widths, pa.nulls(len(run_starts)), pa.nulls(len(run_starts))
    )

    # Exact duplicates are not needed even as sources, because their own source is also contested.
    contested = np.sort(concat_ranges(positions[~has_source], counts[~has_source]))
    positions, counts = consecutive_runs(contested[~is_exact[contested]], offsets)
    sizes = counts + rule.length - 1
    undecided = to_binary(
        ~is_duplicate[concat_ranges(positions, counts)], lengths_to_offsets(counts)
    )
    yield build_intervals(
        positions,
        counts,
        to_binary(tokens[concat_ranges(positions, sizes)], lengths_to_offsets(sizes)),
        undecided,
    )


def _verify_batch(rule: PassageMatchConfig, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield verified duplicate intervals, and contested intervals with their tokens and an `undecided` mask."""
    for start in range(0, len(batch), _PAGE_BATCH_SIZE):
        yield from _verify_pages(rule, batch.slice(start, _PAGE_BATCH_SIZE))


@materialized
def _verify_candidates(
    texts: DataFrame, routing: BucketPartitioner, rule: PassageMatchConfig
) -> DataFrame:
    """Return intervals that duplicate the earliest doc with their min-hashes, and contested ones with their tokens."""
    candidates = _find_candidate_intervals(texts, routing, rule)
    pages, source_pages = _build_pages(texts, candidates, rule)
    count = F.col("end") - F.col("start")
    token_bytes = SHORT_TOKEN_DTYPE.itemsize
    source_tokens = F.substring(
        "tokens",
        F.col("source_start") % PAGE_SIZE * token_bytes + 1,
        (count + rule.length - 1) * token_bytes,
    )
    join_keys = {"doc": "source", "page": _page_index("source_start")}
    with_source = attach(
        candidates.where(F.isnotnull("source")), source_pages, join_keys, "inner"
    )
    check = F.struct(
        (F.col("start") % PAGE_SIZE).alias("place"),
        count.alias("count"),
        source_tokens.alias("source_tokens"),
    )
    checks = (
        with_source.unionByName(
            candidates.where(F.isnull("source")), allowMissingColumns=True
        )
        .groupBy("doc", _page_index("start").alias("page"))
        .agg(F.collect_list(check).alias("checks"))
    )
    schema = "doc long, rank long, start int, end int, tokens binary, undecided binary"
    return map_batches(
        checks.join(pages, ["doc", "page"]), partial(_verify_batch, rule), schema
    )


@materialized
def _find_repeated_intervals(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return, per doc, the intervals in which duplicate passages start, and its `first_rank` if it has later copies."""
    profiles, routing = profile_corpus(texts, rule.shingle_words)
    results = _verify_candidates(texts, routing, rule)
    verified = results.where(F.isnull("tokens")).select("doc", "start", "end")
    intervals = verified.unionByName(
        contested_repeats(results.where(F.isnotnull("tokens")), rule)
    )
    repeats = intervals.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )
    ranks = (
        profiles.groupBy("row_key")
        .agg(F.min("doc_id"), F.max("doc_id"))
        .toDF("doc", "first_rank", "last_rank")
    )
    return repeats.join(
        ranks.where(F.col("first_rank") < F.col("last_rank")).drop("last_rank"),
        "doc",
        "full",
    )


def _remove_spans(
    rule: PassageMatchConfig, texts: pa.Array, repeats: pa.Array
) -> Columns:
    """Remove the passages and their trailing whitespace. Return the texts, removed word counts and removed spans."""
    data, text_offsets = from_binary(texts)
    word_starts, _, word_offsets = find_word_spans(data, text_offsets)
    intervals, interval_offsets = from_lists(repeats)
    starts, ends = (
        column.astype(np.int64)
        for column in columns_to_numpy(intervals, "start", "end")
    )
    text_indices = offsets_to_row_indices(interval_offsets)
    ends = np.minimum(ends - 1 + rule.min_words, np.diff(word_offsets)[text_indices])
    text_indices, starts, ends = (
        column[ends - starts >= rule.min_words]
        for column in (text_indices, starts, ends)
    )
    rows, starts, ends = find_overlaps([text_indices], starts, ends, 1)
    rows = text_indices[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    byte_starts = word_starts[word_offsets[rows] + starts]
    next_word_starts = np.append(word_starts, len(data))[word_offsets[rows] + ends]
    sizes = np.minimum(next_word_starts, text_offsets[rows + 1]) - byte_starts
    cleaned = to_binary(
        np.delete(data, concat_ranges(byte_starts, sizes)),
        text_offsets - lengths_to_offsets(segment_sums(sizes, offsets)),
    )
    spans = to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    return cleaned.view(pa.string()), segment_sums(ends - starts, offsets), spans


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove from each document (doc_id, text) the passages that also occur in a document with a smaller id.

    Returns all input rows and columns with the deduplicated `text`, plus `removed_words` and `removed_spans`: the
    zero-based word ranges [start, end) that were removed. Existing columns with those names are replaced.

    The first document containing a passage keeps all its occurrences of it. Word comparison ignores ASCII case and
    whitespace. Null or short texts are unchanged, and a full duplicate becomes blank. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Empty input gives an empty result.
    """
    key = F.xxhash64("text")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    repeats = _find_repeated_intervals(
        docs.select(rank.alias("doc_id"), key.alias("row_key"), "text"), rule
    )
    full_range = F.array(
        F.struct(F.lit(0).alias("start"), F.lit(_MAX_POSITION).alias("end"))
    )
    row_repeats = F.when(F.col("rank") > F.col("first_rank"), full_range).otherwise(
        F.col("repeats")
    )

    text = F.col("row.text")
    has_repeats = F.isnotnull("repeats")
    removal = apply_text_udf(
        partial(_remove_spans, rule),
        _REMOVAL_SCHEMA,
        F.when(has_repeats, text),
        "repeats",
    )
    with_repeats = attach(
        nest_row(docs, doc=key, rank=rank), repeats, ["doc"]
    ).withColumn("repeats", row_repeats)
    result = with_repeats.withColumn("cut", removal)
    cleaned_text = F.when(has_repeats, F.col("cut.text")).otherwise(text)
    return unnest_row(
        result,
        text=cleaned_text,
        removed_words=F.col("cut.words"),
        removed_spans=F.col("cut.spans"),
    )
