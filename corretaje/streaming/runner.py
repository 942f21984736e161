"""Run micro-batch jobs with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corretaje.operators.joins import anti_join
from corretaje.sources.files import file_fingerprint
from corretaje.sources.workspace import short_lived_tables
from corretaje.streaming.sinks import BatchTable, KeyedTable

# Transforms a micro-batch into the rows to write to the sink.
BatchJob = Callable[[DataFrame], DataFrame]

_SOURCE_FILE_COLUMN = "source_file"


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a directory and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Set the number of state partitions for queries started in this block. Spark reads the value only once."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def start_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None,
    job: BatchJob = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's changed rows into a table.

    The query runs every `trigger_interval` or, if none is given, until all currently available files are processed.

    When Spark replays a batch after a restart, an existing partition means that the batch is already committed. It is
    then evaluated against the noop sink, so that Spark can still commit its own state.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.changes:
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_tables():
                table.changes.add(batch_id, job(batch_df))
        table.snapshot_if_due(batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", table.checkpoints
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def _exclude_streamed_rows(
    source_df: DataFrame, streamed_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of new files, excluding those already streamed from a file that has since been rewritten.

    The collected sets hold one entry per file, like Spark's own file listing, and let the scan skip processed files.
    """
    current_files, seen_files = (
        {
            row[_SOURCE_FILE_COLUMN]
            for row in df.select(_SOURCE_FILE_COLUMN).distinct().collect()
        }
        for df in (source_df, streamed_df)
    )
    rewritten_df = streamed_df.where(
        F.col(_SOURCE_FILE_COLUMN).isin(seen_files - current_files)
    )
    return anti_join(
        source_df.where(F.col(_SOURCE_FILE_COLUMN).isin(current_files - seen_files)),
        rewritten_df,
        [key],
    )


def backfill(
    table_df: DataFrame,
    columns: Sequence[str],
    out_dir: str,
    name: str,
    num_batches: int,
) -> DataFrame:
    """Stream selected columns of a stored table. Rows added since the last call arrive in about `num_batches` batches.

    New rows are first split into files and appended to the staging table `name`, whose directory is always the stream
    source. The stream is therefore independent of the input table's file count and tolerates appends and rewrites.
    The first column of `table_df` must be its key.
    """
    spark = table_df.sparkSession
    key = table_df.columns[0]
    staging_table = BatchTable(spark, out_dir, name)
    new_rows_df = table_df.select(
        *dict.fromkeys([key, *columns]), file_fingerprint().alias(_SOURCE_FILE_COLUMN)
    )
    if len(staging_table):
        new_rows_df = _exclude_streamed_rows(new_rows_df, staging_table.read(), key)
    if (row_count := new_rows_df.count()) or not len(staging_table):
        staging_table.add(
            len(staging_table),
            new_rows_df,
            maxRecordsPerFile=str(ceil(row_count / num_batches)),
        )
    latest_batch_df = spark.read.schema(new_rows_df.schema).parquet(
        staging_table.folder_of(len(staging_table) - 1)
    )
    return read_file_stream(
        spark,
        staging_table.path,
        new_rows_df.schema,
        ceil(len(latest_batch_df.inputFiles()) / num_batches),
    ).select(*columns)
