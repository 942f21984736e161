"""Atomic table commits: an interrupted job leaves either the old state or the new one, never a mix.

Spark writes each change to a new directory that is not yet visible to readers. A small manifest file, which lists the
current directories of every table, then commits all of the job's changes at once. Nothing is overwritten or deleted.

    <root>/<table>/<version>-<random>/part=<name>/*.parquet
    <root>/_manifests/<version>.json

A table consists of named partitions ("parts"), such as a month or a load, so a job rewrites only those it changes.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.sources.files import Folder
from corretaje.sources.schemas import SchemaError

PART_COLUMN = "part"

# Prefix of auto-generated partition names.
UNNAMED_PART_PREFIX = "rows-"

_PARQUET_OPTIONS = {"format": "parquet"}


class ConcurrentChangeError(RuntimeError):
    """Raised when another job committed after this one read the warehouse. Nothing was changed; rerun the job."""


@dataclass(frozen=True)
class TableChange:
    """New rows for a table and the partitions they replace. Created by `replace`, `append` or `replace_parts`.

    `notes` are metadata columns that describe this change, such as which rows it affected. They are returned after the
    write, which avoids recomputing them, but are not added to the table schema. `options` are passed to Spark's writer
    and reader, and may set a `format` other than Parquet.
    """

    table: str
    rows: DataFrame
    dropped_parts: Collection[str] | None
    part: str | Column
    notes: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


def replace(
    table: str, df: DataFrame, notes: Sequence[str] = (), **options: str
) -> TableChange:
    """Return a change that overwrites the whole table."""
    return TableChange(
        table,
        df,
        dropped_parts=None,
        part=UNNAMED_PART_PREFIX + generate_unique_name(),
        notes=notes,
        options=options,
    )


def append(
    table: str,
    df: DataFrame,
    part: str | None = None,
    notes: Sequence[str] = (),
    **options: str,
) -> TableChange:
    """Return a change that appends `df` as its own partition, replacing any existing partition of the same name."""
    return TableChange(
        table,
        df,
        dropped_parts=(),
        part=part or UNNAMED_PART_PREFIX + generate_unique_name(),
        notes=notes,
        options=options,
    )


def replace_parts(
    table: str,
    df: DataFrame,
    part: Column,
    dropped_parts: Collection[str] | None,
    **options: str,
) -> TableChange:
    """Return a change that drops `dropped_parts` (all partitions if None) and writes `df` partitioned by `part`.

    Partition names consist of letters, digits, hyphens and underscores.
    """
    return TableChange(
        table, df, dropped_parts=dropped_parts, part=part, options=options
    )


def generate_unique_name() -> str:
    return uuid4().hex[:16]


def get_run_part_name(run_time: datetime) -> str:
    """Return the name of the partition that holds the rows added by one job run."""
    return f"run-{run_time:%Y%m%d-%H%M%S}"


def get_stored_part_name() -> Column:
    """Extract each row's partition name from its file path. The rows must come directly from `Warehouse.read`."""
    return F.substring_index(
        F.substring_index("_metadata.file_path", f"/{PART_COLUMN}=", -1), "/", 1
    )


@dataclass(frozen=True)
class _StoredTable:
    ddl: str
    options: dict[str, str]
    # Directory of each partition, relative to the warehouse root.
    parts: dict[str, str]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    tables: dict[str, _StoredTable] = field(default_factory=dict)

    @staticmethod
    def file_name(version: int) -> str:
        return f"{version:010d}.json"

    @classmethod
    def read(cls, manifest_dir: Folder, version: int) -> _Manifest:
        if version == 0:
            return cls()
        manifest_data = json.loads(manifest_dir.read(cls.file_name(version)))
        return cls(
            version,
            {
                name: _StoredTable(**table)
                for name, table in manifest_data["tables"].items()
            },
        )

    @classmethod
    def latest(cls, manifest_dir: Folder) -> _Manifest:
        """Read the latest manifest. Versions are contiguous, so an exponential search finds it in a few lookups."""

        def is_missing(version: int) -> bool:
            return not manifest_dir.has(cls.file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return cls.read(
            manifest_dir, bisect_left(range(1, upper_bound), True, key=is_missing)
        )


class Warehouse:
    """A snapshot of the tables under one root directory, taken when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._current = _Manifest.latest(self._manifests)

    def __contains__(self, table: str) -> bool:
        return table in self._current.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._current.tables)

    def has_part(self, table: str, part: str) -> bool:
        """Return whether the partition exists. Jobs that name a partition per run use this to detect a committed run."""
        return table in self and part in self._current.tables[table].parts

    def folders(self, table: str) -> dict[str, str]:
        """Return the current directory of each of the table's partitions."""
        return {
            name: f"{self.root}/{relative_path}"
            for name, relative_path in self._current.tables[table].parts.items()
        }

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        stored_table = self._current.tables[table]
        paths = [
            path
            for name, path in self.folders(table).items()
            if parts is None or name in parts
        ]
        return _scan_folders(self.spark, paths, stored_table.ddl, stored_table.options)

    def publish(self, *changes: TableChange) -> dict[str, DataFrame]:
        """Commit the changes atomically. Return the written rows, read back from storage and keyed by table."""
        with self.publication() as transaction:
            return transaction.write(*changes)

    @contextmanager
    def publication(self) -> Iterator[WriteTransaction]:
        """Open a transaction for changes that depend on each other. It commits if the block exits without an error."""
        pending_manifest = _Manifest(
            self._current.version + 1, dict(self._current.tables)
        )
        yield WriteTransaction(self.spark, self.root, pending_manifest)
        try:
            self._manifests.create(
                _Manifest.file_name(pending_manifest.version),
                json.dumps(asdict(pending_manifest)),
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.root} changed while the job was running"
            ) from error
        self._current = pending_manifest


class WriteTransaction:
    """Writes changes to new directories and registers them in an uncommitted manifest."""

    def __init__(self, spark: SparkSession, root: str, pending_manifest: _Manifest):
        self._spark = spark
        self._root = root
        self._draft = pending_manifest

    def write(self, *changes: TableChange) -> dict[str, DataFrame]:
        """Write the changes as concurrent Spark jobs. Return the rows of each table's last change, read back."""
        with ThreadPoolExecutor(max_workers=max(len(changes), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(self._save), change)
                for change in changes
            ]
        return {
            change.table: self._enter(change, future.result())
            for change, future in zip(changes, futures)
        }

    def write_split(
        self, condition: Column, matched: TableChange, unmatched: TableChange
    ) -> list[DataFrame]:
        """Split the same rows between two changes in one pass. Rows that satisfy `condition` go to `matched`."""
        part = F.when(condition, matched.part).otherwise(unmatched.part)
        part_paths = self._save(
            replace_parts(
                f"{unmatched.table}+{matched.table}", unmatched.rows, part, None
            )
        )
        return [
            self._enter(
                change,
                {
                    name: path
                    for name, path in part_paths.items()
                    if name == change.part
                },
            )
            for change in (matched, unmatched)
        ]

    def _save(self, change: TableChange) -> dict[str, str]:
        """Write the change's data files and return the relative path of each new partition."""
        relative_path = (
            f"{change.table}/{self._draft.version:06d}-{generate_unique_name()}"
        )
        path = f"{self._root}/{relative_path}"
        options = {**_PARQUET_OPTIONS, **change.options}
        if isinstance(change.part, str):
            change.rows.write.save(f"{path}/{PART_COLUMN}={change.part}", **options)
        else:
            change.rows.withColumn(PART_COLUMN, change.part).write.save(
                path, partitionBy=PART_COLUMN, **options
            )
        part_dirs = [
            name
            for name in Folder(self._spark, path).names()
            if name.startswith(f"{PART_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{PART_COLUMN}="): f"{relative_path}/{name}"
            for name in part_dirs
        }

    def _enter(self, change: TableChange, new_parts: Mapping[str, str]) -> DataFrame:
        paths = [
            f"{self._root}/{relative_path}" for relative_path in new_parts.values()
        ]
        written_df = _scan_folders(
            self._spark,
            paths,
            change.rows.drop(PART_COLUMN).schema.toDDL(),
            change.options,
        )
        ddl = written_df.drop(*change.notes).schema.toDDL()
        existing_table = self._draft.tables.get(change.table)
        retained_parts = {}
        if existing_table and change.dropped_parts is not None:
            retained_parts = {
                name: path
                for name, path in existing_table.parts.items()
                if name not in change.dropped_parts
            }
        if retained_parts and ddl != existing_table.ddl:
            raise SchemaError(
                f"{change.table}: the new rows have other columns than the stored ones"
            )
        self._draft.tables[change.table] = _StoredTable(
            ddl, dict(change.options), {**retained_parts, **new_parts}
        )
        return written_df


def _scan_folders(
    spark: SparkSession, paths: Iterable[str], ddl: str, options: Mapping[str, str]
) -> DataFrame:
    return spark.read.load(
        list(paths),
        schema=ddl,
        recursiveFileLookup=True,
        **{**_PARQUET_OPTIONS, **options},
    )
