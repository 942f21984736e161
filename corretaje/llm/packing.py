"""Pack documents into fixed-length training sequences, minimizing padding and unnecessary splits.

`tokenize_and_split` tokenizes documents into pieces, `pack_pieces` assigns each piece a sequence and offset, and
`build_sequences` concatenates the token ids. Only the length histogram and the packing plan derived from it pass
through the driver; both are bounded by the context window size.
"""

from collections import Counter
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corretaje.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from corretaje.llm.packing_plan import PackingPlan, plan_sequences
from corretaje.llm.tasks import Columns, nest_row, map_text_slices, unnest_row
from corretaje.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    make_batch_encoder,
    load_tokenizer,
    read_tokenizer_file,
    require_word_tokenizer,
)
from corretaje.operators.ordering import add_group_row_number
from corretaje.sources.workspace import materialize

CONTEXT_WINDOW = 2048
# Pieces of equal length are numbered in salted buckets (lanes) of about this size, to avoid skew from common lengths.
TOKENS_PER_LANE = 500_000


@lru_cache(maxsize=1)
def _load_cached_tokenizer(content: bytes) -> ChunkCache:
    return ChunkCache(make_batch_encoder(load_tokenizer(content)))


def _pieces(
    vocabulary: Broadcast, end_id: int, window: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = _load_cached_tokenizer(vocabulary.value).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
    rows = offsets_to_row_indices(piece_offsets)
    starts = (np.arange(len(rows)) - piece_offsets[rows]) * window
    lengths = (doc_tokens[rows] - starts).clip(max=window)
    return (
        batch["doc_id"].take(rows),
        starts,
        lengths,
        doc_tokens[rows],
        to_binary(ids, lengths_to_offsets(lengths)),
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document (doc_id, text), append `end_id`, and split the ids into pieces of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian unsigned 32-bit integers). Null or empty text yields only the end id. Every input row produces its
    own pieces, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    content = read_tokenizer_file(tokenizer_file)
    require_word_tokenizer(content)
    tokenize_batch = partial(
        _pieces, docs.sparkSession.sparkContext.broadcast(content), end_id, window
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_text_slices(docs.select("doc_id", "text"), tokenize_batch, schema)


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    length = F.coalesce("length", F.lit(0))
    shuffle_key = F.xxhash64("doc_id", "start")
    return materialize(nest_row(pieces, length=length, mixing=shuffle_key))


def _build_plan(
    materialized: DataFrame, window: int, max_padding: float
) -> PackingPlan:
    histogram = dict(
        materialized.groupBy(F.least("length", F.lit(window + 1))).count().collect()
    )
    return plan_sequences(histogram, window, max_padding)


def _join_plan_ranges(
    numbered: DataFrame, ranges: list[tuple], *columns: str
) -> DataFrame:
    """Range join each piece to the plan rows (length, first number, last number, *values) that cover it."""
    columns = ["for_length", "first", "last", *columns]
    table = pa.table(
        list(np.array(ranges, np.int64).reshape(-1, len(columns)).T), columns
    )
    condition = (F.col("length") == F.col("for_length")) & F.col("number").between(
        F.col("first"), F.col("last")
    )
    return numbered.join(
        F.broadcast(numbered.sparkSession.createDataFrame(table)), condition
    )


def _split_pieces(numbered: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split pieces according to the plan and renumber the resulting parts within each length."""
    ranges = []
    input_counts = Counter()
    output_counts = Counter()
    for parts, count in plan.cuts.items():
        length = sum(parts)
        for offset, size in zip(accumulate(parts, initial=0), parts):
            ranges.append(
                (
                    length,
                    input_counts[length] + 1,
                    input_counts[length] + count,
                    offset,
                    size,
                    output_counts[size] - input_counts[length],
                )
            )
            output_counts[size] += count
        input_counts[length] += count
    offset, size = F.col("skip"), F.col("size")
    row = (
        F.col("row")
        .withField("start", F.col("row.start") + offset)
        .withField("length", size)
    )
    if "ids" in numbered.schema["row"].dataType.names:
        row = row.withField(
            "ids",
            F.substring(
                "row.ids",
                offset * TOKEN_ID_DTYPE.itemsize + 1,
                size * TOKEN_ID_DTYPE.itemsize,
            ),
        )
    parts = _join_plan_ranges(numbered, ranges, "skip", "size", "shift")
    return parts.select(
        row.alias("row"),
        size.alias("length"),
        (F.col("number") + F.col("shift")).alias("number"),
    )


def _placement_ranges(plan: PackingPlan) -> list[tuple]:
    """Map ranges of piece numbers, per length, to token positions in the concatenation of all sequences."""
    ranges = []
    assigned_counts = Counter()
    pack_start = 0
    for _, content, repeats in plan.packs:
        position = pack_start
        for length, per_sequence in content:
            ranges.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + per_sequence * repeats,
                    per_sequence,
                    position,
                )
            )
            assigned_counts[length] += per_sequence * repeats
            position += length * per_sequence
        pack_start += plan.window * repeats
    return ranges


def _number_pieces(materialized: DataFrame, plan: PackingPlan) -> DataFrame:
    """Add `number`, the row number of each piece among pieces of the same length."""
    tokens_by_length = np.zeros(plan.window + 1, np.int64)
    for parts, count in plan.cuts.items():
        tokens_by_length[sum(parts)] += sum(parts) * count
    num_buckets = F.from_json(
        F.lit(str((tokens_by_length // TOKENS_PER_LANE + 1).tolist())), "array<bigint>"
    )[F.col("length")]
    materialized = materialized.withColumn("lane", F.pmod("mixing", num_buckets))
    bucket_keys = ["length", "lane"]
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        materialized.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("before"))
    )
    numbered = add_group_row_number(materialized, bucket_keys, ["mixing"], "number")
    return numbered.join(bucket_offsets, bucket_keys).withColumn(
        "number", F.col("before") + F.col("number")
    )


def _assign_positions(materialized: DataFrame, plan: PackingPlan) -> DataFrame:
    numbered = _number_pieces(materialized, plan)
    positioned = _join_plan_ranges(
        _split_pieces(numbered, plan) if plan.cut_lengths else numbered,
        _placement_ranges(plan),
        "times",
        "position",
    )
    return unnest_row(
        positioned,
        sequence_id=F.expr(f"position div {plan.window} + (number - first) div times"),
        offset=F.expr(f"position % {plan.window} + (number - first) % times * length"),
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, max_padding: float = 1.0
) -> DataFrame:
    """Add or replace a zero-based `sequence_id` and a gap-free `offset` within it for pieces (doc_id, start, length).

    By default pieces are not split further. If whole pieces would leave a padding ratio above `max_padding`, e.g. when
    most are just over half a window, some are split to fill the space left in other sequences. Each part becomes a row
    with its own `start`, `length` and `ids`.

    Pieces of equal length are assigned in hash order, which shuffles documents independently of partitioning. Duplicate
    pieces each get their own position. A length that is null or outside 1 to `window` raises an error. Empty input
    returns no rows.
    """
    materialized = _materialize_pieces(pieces)
    return _assign_positions(
        materialized, _build_plan(materialized, window, max_padding)
    )


def add_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the checksum of each piece's token ids, after the `length` column."""
    leading_cols = ["doc_id", "start", "length"]
    return pieces.select(
        *leading_cols,
        F.crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_cols).columns,
    )


def build_manifest(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, max_padding: float = 1.0
) -> DataFrame:
    """Pack the output of `tokenize_and_split` as `pack_pieces` does, replacing `ids` with the checksum `ids_crc32`.

    Texts are tokenized only once. Token ids are read back and shuffled only for the lengths that the plan splits.
    """
    materialized = _materialize_pieces(add_checksums(pieces))
    plan = _build_plan(materialized, window, max_padding)
    pruned_row = F.col("row").withField(
        "ids", F.when(F.col("length").isin(plan.cut_lengths), F.col("row.ids"))
    )
    packed = _assign_positions(materialized.withColumn("row", pruned_row), plan)
    return packed.withColumn("ids_crc32", F.coalesce(F.crc32("ids"), "ids_crc32")).drop(
        "ids"
    )


def build_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to the window, and the `lengths` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    padding = F.lit(np.full(window, pad_id, TOKEN_ID_DTYPE).tobytes())
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.substring(
        F.concat(concatenated, padding), 1, window * TOKEN_ID_DTYPE.itemsize
    )
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )
