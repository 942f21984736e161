"""Copy-on-write for tables partitioned by month and key hash, so write cost scales with the partitions affected.

A partition holds one month's rows whose key hash starts with a given bit prefix, and is named accordingly, e.g.
`2024-03_0110_<write>`. Larger months use longer prefixes. Partitions can therefore be pruned by name alone. A job
scans the key columns of the candidate partitions and rewrites only those that actually change. Appended rows go to
new partitions, which are merged with others of the same month and prefix whenever they are rewritten together.
"""

from __future__ import annotations

import dataclasses
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.codes import RECEIPT_KEY, TRANSACTION_KEY
from corretaje.operators.edits import delete_where
from corretaje.operators.joins import semi_join, anti_join
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import (
    PORTFOLIO,
    RECEIPTS,
    TRANSACTIONS,
    Table,
    inherit_constraints,
    assert_not_null,
)
from corretaje.sources.warehouse import (
    PART_COLUMN,
    TableChange,
    Warehouse,
    replace_parts,
    get_stored_part_name,
    generate_unique_name,
)
from corretaje.sources.workspace import materialize

ROWS_PER_PARTITION = 500_000
# Each month of a table has 4 to 4,096 partitions. A small append adds a single partition.
MIN_BITS = 2
MAX_BITS = 12
# Max values (rows x columns) a task sorts and writes. In memory each takes 8 bytes even if null; strings take more.
VALUES_PER_TASK = 8_000_000

# Row counts are collected per hash slot. A collision is harmless: both partitions are written by the same tasks.
_SLOTS_PER_TASK = 32


def _choose_hash_bits(n_rows: int) -> int:
    return min((n_rows // ROWS_PER_PARTITION).bit_length(), MAX_BITS)


@dataclass(frozen=True)
class PartitionLayout:
    """A partitioning scheme: the key columns to hash and an optional date column to partition by month."""

    key: Sequence[str]
    month_of: str | None = None

    def hash_bits(self) -> Column:
        return F.lpad(
            F.bin(F.shiftrightunsigned(F.xxhash64(*self.key), 64 - MAX_BITS)),
            MAX_BITS,
            "0",
        )

    def month(self) -> Column:
        return (
            F.coalesce(F.date_format(self.month_of, "yyyy-MM"), F.lit("undated"))
            if self.month_of
            else F.lit("all")
        )

    def partition(self, n_bits: int | Column) -> Column:
        return F.concat(
            self.month(), F.lit("_"), F.substring(self.hash_bits(), 1, n_bits)
        )

    def month_sizes(self, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(self.month()).count().collect())

    def fitted_to(self, month_sizes: Mapping[str, int], min_bits: int) -> Column:
        """Return the partition expression, with the hash prefix length chosen from each month's row count."""
        months_by_bits = defaultdict(list)
        for month, size in month_sizes.items():
            months_by_bits[_choose_hash_bits(size)].append(month)
        overrides = [
            F.when(self.month().isin(months), n_bits)
            for n_bits, months in months_by_bits.items()
            if n_bits > min_bits
        ]
        return self.partition(F.coalesce(*overrides, F.lit(min_bits)))


TABLE_LAYOUTS = {
    TRANSACTIONS.name: PartitionLayout(TRANSACTION_KEY, "compensationdate"),
    RECEIPTS.name: PartitionLayout(RECEIPT_KEY, "fecha_datos"),
    PORTFOLIO.name: PartitionLayout(["num_poliza"]),
}


def _parse_hash_bits(name: str) -> str | None:
    """Return a partition's hash prefix, or None if it was written without a layout and may contain any key."""
    return name.split("_")[1] if name.count("_") == 2 else None


def _estimate_task_count(n_rows: int, n_columns: int) -> int:
    """Return the task count needed to respect VALUES_PER_TASK, with a four-sigma margin for hash distribution."""
    max_rows_per_task = VALUES_PER_TASK / n_columns
    return ceil(n_rows / max_rows_per_task * (1 + 4 / sqrt(max_rows_per_task)))


def _repartition_evenly(
    rows: DataFrame, counted: DataFrame, partition: Column, tasks: int
) -> DataFrame:
    """Repartition `rows` into tasks of similar size, assuming the same partition distribution as `counted`.

    Cumulative partition row counts are split into equal ranges, so a small partition usually stays in one file and a
    large one spans many tasks. Counting reads only the key columns, whereas range sampling would read all columns.
    """
    n_slots = tasks * _SLOTS_PER_TASK
    slot = F.pmod(F.hash(partition), F.lit(n_slots))
    counts = dict(counted.groupBy(slot).count().collect())
    sizes = [counts.get(index, 0) for index in range(n_slots)]
    offsets = list(accumulate(sizes, initial=0))
    size, offset = (
        F.from_json(F.lit(str(values)), "array<bigint>")[slot]
        for values in (sizes, offsets)
    )
    # Hashing the whole row also spreads out hot keys, and is deterministic across task retries.
    position = offset + F.pmod(
        F.xxhash64(*rows.drop(PART_COLUMN).columns), F.greatest(size, F.lit(1))
    )
    task_id = (position * tasks / max(offsets[-1], 1)).cast("int")
    return (
        rows.withColumn("_task", task_id).repartitionById(tasks, "_task").drop("_task")
    )


@dataclass(frozen=True)
class PartitionSelection:
    """A subset of a table's partitions. Create it with `of`, prune it, then build the change that overwrites it.

    A table that is still `unpublished` cannot be pruned: its first change partitions and writes the whole table.
    """

    warehouse: Warehouse
    table: str
    layout: PartitionLayout
    names: frozenset[str]
    unpublished: DataFrame | None = None

    @classmethod
    def of(
        cls, warehouse: Warehouse, table: str, layout: PartitionLayout
    ) -> PartitionSelection:
        """Select all partitions of a table. The selection is empty if the table does not exist yet."""
        return cls(
            warehouse,
            table,
            layout,
            frozenset(warehouse.folders(table) if table in warehouse else ()),
        )

    def starting_from(
        self, load_initial_state: Callable[[], DataFrame]
    ) -> PartitionSelection:
        return (
            self
            if self.table in self.warehouse
            else dataclasses.replace(self, unpublished=load_initial_state())
        )

    def __or__(self, other: PartitionSelection) -> PartitionSelection:
        return self._only([*self.names, *other.names])

    @cached_property
    def rows(self) -> DataFrame:
        return (
            self.warehouse.read(self.table, self.names)
            if self.unpublished is None
            else self.unpublished
        )

    def near(self, keys: DataFrame) -> PartitionSelection:
        """Prune to partitions whose hash prefix matches a layout key in `keys`, without scanning the table."""
        if not any(map(_parse_hash_bits, self.names)):
            return self
        dtypes = dict(self._no_rows.dtypes)
        typed_keys = keys.select(
            *(F.col(name).cast(dtypes[name]) for name in self.layout.key)
        )
        hashes = [
            bits
            for (bits,) in typed_keys.select(self.layout.hash_bits())
            .distinct()
            .collect()
        ]
        prefixes = {bits[:length] for bits in hashes for length in range(MAX_BITS + 1)}
        return self._only(
            [name for name in self.names if (_parse_hash_bits(name) or "") in prefixes]
        )

    def with_rows(
        self, row_filter: Callable[[DataFrame], DataFrame]
    ) -> PartitionSelection:
        """Select partitions with at least one row passing `row_filter`. Only the columns it references are read."""
        if not self.names:
            return self
        matched = row_filter(self.rows.withColumn(PART_COLUMN, get_stored_part_name()))
        return self._only(
            [name for (name,) in matched.select(PART_COLUMN).distinct().collect()]
        )

    def where(self, condition: Column) -> PartitionSelection:
        return self.with_rows(lambda rows: rows.where(condition))

    def holding(self, keys: DataFrame, on: Sequence[str]) -> PartitionSelection:
        candidates = self.near(keys) if set(self.layout.key) <= set(on) else self
        return candidates.with_rows(lambda rows: semi_join(rows, keys, on))

    def replaced_by(self, rows: DataFrame, notes: Sequence[str] = ()) -> TableChange:
        """Return the change that overwrites the selected partitions with their edited `rows`."""
        prefixes = set(map(_parse_hash_bits, self.names))
        if self.unpublished is not None or None in prefixes:
            return self.laid_out(rows, notes, counted=self.rows)
        partition = self.layout.partition(0)
        existing = sorted({name.rpartition("_")[0] for name in self.names})
        for candidate in map(self.layout.partition, sorted(set(map(len, prefixes)))):
            partition = F.when(candidate.isin(existing), candidate).otherwise(partition)
        return self._change(
            rows,
            partition,
            self.names,
            self.rows,
            self.rows.count() if self.names else 0,
            notes,
        )

    def laid_out(
        self,
        rows: DataFrame,
        notes: Sequence[str] = (),
        min_bits: int = MIN_BITS,
        counted: DataFrame | None = None,
    ) -> TableChange:
        """Like `replaced_by`, but recompute the partitioning, which also merges partitions created by appends.

        Partitions are sized from `rows`, or from `counted` if given: roughly the same data, but cheaper to scan.
        """
        counted = rows if counted is None else counted
        sizes = self.layout.month_sizes(counted)
        # Small months take so few bytes that Spark would otherwise write all their files sequentially in one task.
        min_tasks = (
            len(sizes)
            if len(sizes) > 1 and max(sizes.values()) < ROWS_PER_PARTITION
            else 1
        )
        partition = self.layout.fitted_to(sizes, min_bits)
        return self._change(
            rows, partition, self.names, counted, sum(sizes.values()), notes, min_tasks
        )

    def compacted(self, min_share: float = 0) -> list[TableChange]:
        """Return the changes that merge or split uncompacted partitions: those appended or no longer correctly sized.

        Months without any are skipped. A month is fully rewritten once they hold `min_share` of its rows. Below that,
        they are only merged with each other, so frequent small appends do not trigger rewrites of a large month.
        """
        if not self.names:
            return []
        sizes = Counter(
            dict(self.rows.groupBy(get_stored_part_name()).count().collect())
        )
        names_by_month, to_rewrite, to_merge = defaultdict(list), [], []
        for name in sorted(self.names, key=sizes.__getitem__):
            if self.layout.month_of and _parse_hash_bits(name) is None:
                return [self.laid_out(self.rows)]
            names_by_month[self.layout.month_of and name.partition("_")[0]].append(name)
        for names in names_by_month.values():
            total_rows = sum(sizes[name] for name in names)
            target_bits = max(_choose_hash_bits(total_rows), MIN_BITS)
            largest_by_prefix = {
                bits: name
                for name in names
                if len(bits := _parse_hash_bits(name) or "") == target_bits
            }
            uncompacted = set(names) - set(largest_by_prefix.values())
            if (
                uncompacted
                and sum(sizes[name] for name in uncompacted) >= min_share * total_rows
            ):
                to_rewrite += names
            elif len(uncompacted) > 1:
                to_merge += uncompacted
        selections = [
            (self._only(names), bits)
            for names, bits in [(to_rewrite, MIN_BITS), (to_merge, 0)]
            if names
        ]
        return [
            selection.laid_out(selection.rows, min_bits=bits)
            for selection, bits in selections
        ]

    def deleted(self, condition: Column) -> TableChange:
        affected = self.where(condition)
        return affected.replaced_by(delete_where(affected.rows, condition))

    def taken_out(
        self, keys: DataFrame, on: Sequence[str]
    ) -> tuple[TableChange, DataFrame]:
        """Return the change that deletes the rows matching `keys`, along with the deleted rows."""
        affected = self.holding(keys, on)
        return affected.replaced_by(anti_join(affected.rows, keys, on)), semi_join(
            affected.rows, keys, on
        )

    def appended(self, rows: DataFrame) -> TableChange:
        """Return the change that appends rows. For an unpublished table, pair it with one that writes the rest."""
        is_initial_load = self.table not in self.warehouse and self.unpublished is None
        sizes = self.layout.month_sizes(rows)
        partition = self.layout.fitted_to(sizes, MIN_BITS if is_initial_load else 0)
        return self._change(rows, partition, frozenset(), rows, sum(sizes.values()))

    def extended(
        self, rows: DataFrame, required: Sequence[str] = ()
    ) -> list[TableChange]:
        """Return the changes that append rows while preserving all existing ones."""
        initial_load = [] if self.unpublished is None else [self.laid_out(self.rows)]
        return [*initial_load, self.appended(assert_not_null(rows, required))]

    def made_equal_to(self, rows: DataFrame) -> list[TableChange]:
        """Return the changes that sync a table with unique keys to `rows`. Only keys that differ are written."""
        if not self.names:
            return [self.appended(rows)]
        combined = rows.withColumn("is_next", F.lit(True)).unionByName(
            self.rows.withColumn("is_next", F.lit(False))
        )
        flagged = combined.groupBy(rows.columns).agg(
            F.min("is_next").alias("comes"), (~F.max("is_next")).alias("goes")
        )
        diff = materialize(flagged.where("comes OR goes"))
        return [
            self.taken_out(diff.where("goes"), self.layout.key)[0],
            self.appended(diff.where("comes")),
        ]

    def published_as(
        self, rows: DataFrame, *extra_changes: TableChange, notes: dict[str, Column]
    ) -> DataFrame:
        """Publish edited rows that include the annotation columns in `notes`, and return the full table.

        Rows in unaffected partitions take their annotation values from `notes`.
        """
        unaffected = (
            PartitionSelection.of(self.warehouse, self.table, self.layout).names
            - self.names
        )
        written = self.warehouse.publish(
            *extra_changes, self.replaced_by(rows, list(notes))
        )[self.table]
        return (
            written.unionByName(
                self.warehouse.read(self.table, unaffected).withColumns(notes)
            )
            if unaffected
            else written
        )

    def _only(self, names: Sequence[str]) -> PartitionSelection:
        return dataclasses.replace(self, names=frozenset(names))

    @property
    def _no_rows(self) -> DataFrame | None:
        """A DataFrame with the table's schema, obtained without listing files; None if there is no schema yet."""
        return (
            self.warehouse.read(self.table, ())
            if self.table in self.warehouse
            else self.unpublished
        )

    def _change(
        self,
        rows: DataFrame,
        partition: Column,
        replaced_names: frozenset[str],
        counted: DataFrame,
        n_rows: int,
        notes: Sequence[str] = (),
        min_tasks: int = 1,
    ) -> TableChange:
        if (schema_df := self._no_rows) is not None:
            rows = inherit_constraints(
                rows.select(*schema_df.columns, *notes), schema_df
            )
        with_partition = rows.withColumn(
            PART_COLUMN, F.concat(partition, F.lit(f"_{generate_unique_name()}"))
        )
        # Each task sorts everything it writes. The rebalance hint sizes tasks by compressed bytes, which for wide,
        # mostly null rows are 1/20 of the in-memory size, so only use it when the whole change fits in one task.
        n_tasks = _estimate_task_count(n_rows, len(with_partition.columns))
        if n_tasks > 1:
            repartitioned = _repartition_evenly(
                with_partition, counted, partition, max(n_tasks, min_tasks)
            )
        else:
            repartitioned = (
                with_partition.repartition(min_tasks, PART_COLUMN)
                if min_tasks > 1
                else with_partition.hint("rebalance", PART_COLUMN)
            )
        return dataclasses.replace(
            replace_parts(
                self.table, repartitioned, F.col(PART_COLUMN), replaced_names
            ),
            notes=notes,
        )


def get_partitions(office: BackOffice, table: Table) -> PartitionSelection:
    """Select all partitions of the transactions, receipts or portfolio table in the office's output directory."""
    published = PartitionSelection.of(
        office.warehouse, table.name, TABLE_LAYOUTS[table.name]
    )
    return published.starting_from(lambda: office.read(table))
