"""Streaming sinks backed by plain Parquet tables, with one partition per micro-batch."""

from collections.abc import Sequence
from math import inf
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from corretaje.operators.joins import attach
from corretaje.operators.ordering import top_row_per_group
from corretaje.sources.files import Folder

BATCH_COLUMN = "batch_number"

# Number of batches between checks of whether a snapshot would reduce the read cost.
SNAPSHOT_INTERVAL = 16
# Approximate overhead of listing and opening a batch, expressed as bytes read in the same time.
OPENING_BYTES = 4 << 20


class BatchTable:
    """A standard Parquet table at `<out_dir>/<name>`, with one `<column>=<number>` partition per batch."""

    def __init__(
        self, spark: SparkSession, out_dir: str, name: str, column: str = BATCH_COLUMN
    ):
        self.path = f"{str(out_dir).rstrip('/')}/{name}"
        self._spark, self._folder, self._prefix = (
            spark,
            Folder(spark, self.path),
            f"{column}=",
        )

    def __contains__(self, number: int) -> bool:
        return self._folder.has(f"{self._prefix}{number}")

    def __len__(self) -> int:
        return len(self.numbers())

    def numbers(self, up_to: float = inf) -> list[int]:
        partition_values = (
            name.removeprefix(self._prefix)
            for name in self._folder.names()
            if name.startswith(self._prefix)
        )
        return sorted(
            number for number in map(int, partition_values) if number <= up_to
        )

    def reading_cost(self, batch_numbers: Sequence[int]) -> int:
        return sum(
            OPENING_BYTES + self._folder.bytes_in(f"{self._prefix}{number}")
            for number in batch_numbers
        )

    def folder_of(self, number: int) -> str:
        return f"{self.path}/{self._prefix}{number}"

    def read(self, *batch_numbers: int) -> DataFrame:
        """Read the given batches, or all batches if none are given."""
        return self._spark.read.option("basePath", self.path).parquet(
            *[*map(self.folder_of, batch_numbers)] or [self.path]
        )

    def add(
        self,
        number: int,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: str,
    ) -> None:
        """Write a batch atomically, staging it in a directory that readers ignore until it is committed."""
        staging_dir = f"_draft-{uuid4().hex}"
        rows.write.options(**options).parquet(
            f"{self.path}/{staging_dir}", partitionBy=partition_by
        )
        self._folder.finish(staging_dir, f"{self._prefix}{number}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as per-batch `changes` plus periodic full snapshots.

    A snapshot is written once the changes since the previous one cost more to read than that snapshot. Read cost thus
    scales with the table's size rather than its history, and all snapshots together cost at most twice as much as the
    changes.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, name: str, key: Sequence[str]
    ):
        self.changes = BatchTable(spark, out_dir, name)
        self.snapshots = BatchTable(spark, out_dir, f"{name}_snapshots")
        self.checkpoints = f"{out_dir}/_streams/{name}"
        self._key = key

    def read(self, as_of_batch: float = inf) -> DataFrame:
        """Return the latest row for each key as of the given batch. Key comparison is null-safe."""
        snapshot_batches, change_batches = self._needed_for(as_of_batch)
        if snapshot_batches and not change_batches:
            return self.snapshots.read(*snapshot_batches).drop(BATCH_COLUMN)
        if not change_batches:
            raise LookupError(f"{self.changes.path} has no batch that early")
        changed_df = top_row_per_group(
            self.changes.read(*change_batches), self._key, [BATCH_COLUMN]
        )
        if not snapshot_batches:
            return changed_df.drop(BATCH_COLUMN)
        changed_keys_df = (
            self.changes.read(*change_batches).select(*self._key).distinct()
        )
        unchanged_df = attach(
            self.snapshots.read(*snapshot_batches),
            changed_keys_df,
            self._key,
            "left_anti",
            nulls_equal=True,
        )
        return changed_df.unionByName(unchanged_df).drop(BATCH_COLUMN)

    def snapshot_if_due(self, number: int) -> None:
        """Write a snapshot if one is due. Call this after a batch is committed, and again if it is replayed."""
        if (number + 1) % SNAPSHOT_INTERVAL == 0:
            snapshot_batches, change_batches = self._needed_for(number)
            if self.changes.reading_cost(change_batches) > self.snapshots.reading_cost(
                snapshot_batches
            ):
                self.snapshots.add(number, self.read(number).hint("rebalance"))

    def _needed_for(self, as_of_batch: float) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the later changes, up to `as_of_batch`."""
        snapshot_batches = self.snapshots.numbers(as_of_batch)[-1:]
        return snapshot_batches, [
            number
            for number in self.changes.numbers(as_of_batch)
            if number > max(snapshot_batches, default=-1)
        ]
