"""Helpers for running vectorized code on executors over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from ctypes import pythonapi
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from itertools import pairwise
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from corretaje.functions import ColumnOrName
from corretaje.llm.arrays import run_offsets
from corretaje.operators.joins import attach
from corretaje.sources.files import Folder
from corretaje.sources.workspace import materialize_step, new_temp_path

# Texts are processed in slices of about this size to bound task memory. A single longer text is never split.
SLICE_BYTES = 2 << 20
# Lower than Spark's 64 MB default, because each task holds several times the batch size off-heap.
BATCH_BYTES = 8 << 20

# The columns of an output batch, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _add_modules(archive: ZipFile, folder: Traversable, archive_path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        _add_modules(archive, files("corretaje"), "corretaje")
    folder = Folder(spark, new_temp_path(spark, "code"))
    zip_name = f"corretaje-{folder.path.rpartition('-')[2]}.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size, unless the session already configures one."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(pythonapi, "malloc_trim", None):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows that each hold about SLICE_BYTES of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
        )
    )


def apply_text_udf(
    func: Callable[..., pa.Array | Columns],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply `func` as an Arrow UDF to a text column and any extra columns, one slice at a time.

    For a struct return type, `func` returns one array per field.
    """
    _configure_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def multi_column_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for rows in iter_text_slices(columns[0]):
                result = func(*(column[rows] for column in columns))
                if pa.types.is_struct(arrow_type):
                    result = pa.record_batch(
                        list(result), schema=pa.schema(arrow_type)
                    ).to_struct_array()
                yield result
        _release_memory()

    def single_column_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return multi_column_udf(zip(batches))

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(
        multi_column_udf if extra_cols else single_column_udf, spark_type
    ).asNondeterministic()(text, *extra_cols)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func` once per partition with an iterator over its non-empty batches."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    return map_partitions(
        rows,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_text_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Call `func` on slices of rows, bounded by the total size of their `text` column."""
    return map_batches(
        rows,
        lambda batch: (func(batch[part]) for part in iter_text_slices(batch["text"])),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Group by an integer key and call `func` on tables of complete groups, sorted by key and many at a time.

    The caller must ensure that every group fits in a task's memory. Keys are hash-partitioned by default. If they are
    numbered from 0, pass `tasks` to assign them round-robin, which stays balanced even with only a few large groups.
    """

    def process_groups(batches):
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or pending and pending[-1][key][0].as_py() != keys[0]:
                yield from func(
                    pa.Table.from_batches([*pending, batch[:last_group_start]])
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending))

    partitioned = (
        rows.repartitionById(tasks, F.col(key).cast("int"))
        if tasks
        else rows.repartition(key)
    )
    return map_partitions(partitioned.sortWithinPartitions(key), process_groups, schema)


def collect_tiles(
    rows: DataFrame,
    key_cols: Sequence[str],
    entry: Column,
    tile_size: int,
    output_col: str,
) -> DataFrame:
    """Collect each key's entries into sorted arrays of up to about `tile_size`, salting large keys across rows."""
    tile_counts = (
        rows.groupBy(*key_cols)
        .agg(F.ceil(F.count("*") / tile_size).alias("_tiles"))
        .where(F.col("_tiles") > 1)
    )
    salted = attach(rows, materialize_step(tile_counts), key_cols).groupBy(
        *key_cols, F.pmod(F.xxhash64(entry), "_tiles")
    )
    return salted.agg(F.sort_array(F.collect_list(entry)).alias(output_col)).select(
        *key_cols, output_col
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task deduplicates before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return rows.withColumn("_copy", row_number).where(F.col("_copy") == 1).drop("_copy")


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add the given working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns from the `row` struct and add `results`, replacing columns of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return rows.select(*columns.values())
