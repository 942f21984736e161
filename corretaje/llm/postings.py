"""Partition postings by shingle for the operators that detect duplicate text.

A corpus has about as many postings as words, which is too many to shuffle as one row each. They are packed instead:
one row per batch and bucket, with a binary column per field. A profiling pass over the corpus sets the number of
buckets and finds the common shingles, whose postings are salted so that boilerplate does not cause skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.llm.arrays import (
    columns_to_numpy,
    lookup_sorted,
    from_binary,
    mix64,
    run_offsets,
    segment_sums,
    to_binary,
    to_lists,
)
from corretaje.llm.tasks import Columns, map_groups, map_text_slices
from corretaje.llm.words import RaggedHashes, count_shingles
from corretaje.sources.workspace import materialize_step

POSTINGS_PER_BUCKET = 500_000
MAX_BUCKETS_PER_TASK = 32
# A shingle is common if its document frequency, summed over the batches where it occurs in several texts, reaches
# MIN_COMMON_TEXTS. These settings affect only the execution plan, not the results.
MIN_COMMON_TEXTS = 1000
MAX_COMMON_SHINGLES = 1 << 18
_MIN_COMMON_COUNT = 4

# Maps each field name of a packed record to its dtype.
RecordLayout = Mapping[str, type]


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns postings to buckets. The bucket depends only on the posting, so task retries are deterministic."""

    buckets: int
    tasks: int
    common: Broadcast

    def commonness(self, shingles: np.ndarray) -> np.ndarray:
        """Return the approximate document frequency of each common shingle, and 0 for the others."""
        keys, doc_freqs = self.common.value
        return np.append(doc_freqs, 0)[lookup_sorted(keys, shingles)]

    def bucket_of(self, shingles: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
        salted = shingles.copy()
        common = np.flatnonzero(self.commonness(shingles))
        salted[common] = mix64(shingles[common] ^ doc_keys[common])
        return salted % self.buckets

    def maybe_shared(self, shingles: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
        """Return indices of postings whose shingle is in several documents, or is common and may be in other buckets."""
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        run_starts = offsets[:-1]
        doc_keys = doc_keys[order]
        is_shared = np.minimum.reduceat(doc_keys, run_starts) != np.maximum.reduceat(
            doc_keys, run_starts
        )
        return order[
            np.repeat(
                is_shared | (self.commonness(shingles[order[run_starts]]) > 0),
                np.diff(offsets),
            )
        ]


def compute_set_keys(shingle_sets: RaggedHashes) -> np.ndarray:
    """Return a 64-bit hash of each shingle set, independent of the text it came from."""
    return mix64(segment_sums(shingle_sets.values, shingle_sets.offsets))


def _profile_batch(width: int, batch: pa.RecordBatch) -> Columns:
    shingle_sets, _ = count_shingles(batch["text"], width)
    sorted_shingles = np.sort(shingle_sets.values)
    offsets = run_offsets(sorted_shingles)
    frequent = np.flatnonzero(np.diff(offsets) >= _MIN_COMMON_COUNT)
    repeats = pa.StructArray.from_arrays(
        [sorted_shingles[offsets[frequent]], np.diff(offsets)[frequent]],
        ["shingle", "texts"],
    )
    first_row_offsets = np.concatenate([[0], np.full(len(batch), len(frequent))])
    return (
        batch["doc_id"],
        batch["row_key"],
        compute_set_keys(shingle_sets),
        np.diff(shingle_sets.offsets),
        to_lists(repeats, first_row_offsets),
    )


def profile_corpus(texts: DataFrame, width: int) -> tuple[DataFrame, BucketPartitioner]:
    """Scan (doc_id, row_key, text) once. Return (doc_id, row_key, set_key, n_shingles) per row, and a partitioner."""
    spark = texts.sparkSession
    schema = "doc_id long, row_key long, set_key long, n_shingles long, repeats array<struct<shingle:long,texts:long>>"
    profiles = materialize_step(
        map_text_slices(texts, partial(_profile_batch, width), schema)
    )
    num_postings = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    common_shingles = (
        profiles.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= MIN_COMMON_TEXTS)
        .orderBy(F.desc("texts"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_postings // POSTINGS_PER_BUCKET, 2 * num_partitions)
    num_tasks = max(ceil(num_buckets / MAX_BUCKETS_PER_TASK), num_partitions)
    partitioner = BucketPartitioner(
        num_buckets,
        num_tasks,
        spark.sparkContext.broadcast(
            columns_to_numpy(common_shingles, "shingle", "texts")
        ),
    )
    return profiles.drop("repeats"), partitioner


def packed_schema(layout: RecordLayout) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in layout)])


def pack_records(
    layout: RecordLayout, buckets: np.ndarray, *columns: np.ndarray
) -> Columns:
    """Pack records into one row per bucket."""
    # Downcast the bucket ids, because NumPy sorts narrow integers in linear time.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    typed_columns = (
        column[order].astype(dtype, copy=False)
        for column, dtype in zip(columns, layout.values(), strict=True)
    )
    return [
        buckets[order[offsets[:-1]]],
        *(to_binary(column, offsets) for column in typed_columns),
    ]


def map_buckets(
    packed: DataFrame,
    layout: RecordLayout,
    func: Callable[..., Columns],
    schema: str,
    tasks: int,
) -> DataFrame:
    """Repartition packed rows into `tasks` partitions and call `func` on the unpacked fields of each bucket."""

    def process_buckets(table: pa.Table) -> Iterator[Columns]:
        for start, end in pairwise(run_offsets(table["bucket"].to_numpy()).tolist()):
            yield func(
                *(
                    from_binary(table[name][start:end], dtype)[0]
                    for name, dtype in layout.items()
                )
            )

    return map_groups(packed, "bucket", process_buckets, schema, tasks)
