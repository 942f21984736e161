"""Maintenance of published tables: deletes that rewrite only affected partitions, dated backups and schema changes."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.operators.edits import delete_where
from corretaje.operators.joins import (
    semi_join,
    materialize_keys,
    anti_join,
    filter_to_key_range,
)
from corretaje.sources.schemas import (
    SchemaError,
    Table,
    with_not_null_constraints,
    inherit_constraints,
)
from corretaje.sources.warehouse import (
    PART_COLUMN,
    TableChange,
    Warehouse,
    append,
    replace,
    replace_parts,
    get_stored_part_name,
)


def create_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Publish `df` with the table's declared schema. Fails on a missing or mistyped column, or a null in a required one.

    The NOT NULL constraints persist, even after a rename, and are enforced on later appends and updates.
    """
    table.check(df)
    constrained_df = with_not_null_constraints(df.select(table.columns), table.required)
    return warehouse.publish(replace(table.name, constrained_df))[table.name]


def filter_new_rows(
    df: DataFrame,
    warehouse: Warehouse,
    tables: Sequence[str],
    key_mapping: Mapping[str, str],
) -> DataFrame:
    """Return the rows whose key is not yet in any of the tables. `key_mapping` maps table key columns to `df` columns."""
    for table in tables:
        if table in warehouse:
            df = anti_join(df, warehouse.read(table), key_mapping)
    return df


def _delete_table_keys(
    warehouse: Warehouse, table: str, keys_df: DataFrame, key_cols: Sequence[str]
) -> TableChange:
    """Build the change that deletes the given keys from a table that is not partitioned by them.

    Only partitions containing a matching key are rewritten. Finding them scans just the key columns and yields the
    keys actually present, which are usually few, so the wide rows need not be shuffled.
    """
    stored_keys_df = filter_to_key_range(
        warehouse.read(table), keys_df, key_cols[0]
    ).select(*key_cols, get_stored_part_name().alias(PART_COLUMN))
    matched_keys_df = materialize_keys(
        semi_join(stored_keys_df, keys_df, key_cols), [*key_cols, PART_COLUMN]
    )
    affected_parts = [
        row[PART_COLUMN]
        for row in matched_keys_df.select(PART_COLUMN).distinct().collect()
    ]
    existing_df = warehouse.read(table, affected_parts)
    remaining_df = anti_join(
        existing_df.withColumn(PART_COLUMN, get_stored_part_name()),
        matched_keys_df,
        key_cols,
    )
    return replace_parts(table, remaining_df, F.col(PART_COLUMN), affected_parts)


def delete_keys(
    warehouse: Warehouse,
    tables: Iterable[str],
    keys_df: DataFrame,
    key_cols: Sequence[str],
) -> list[TableChange]:
    """Build the changes that delete the given keys from each table, skipping tables that do not exist."""
    existing_tables = [table for table in tables if table in warehouse]
    if len(existing_tables) > 1:
        keys_df = materialize_keys(keys_df, key_cols)
    return [
        _delete_table_keys(warehouse, table, keys_df, key_cols)
        for table in existing_tables
    ]


def delete_rows(
    warehouse: Warehouse, table: str, condition: Column
) -> tuple[TableChange, int]:
    """Return the change that deletes the matching rows, and their count. Only affected partitions are rewritten."""
    counts_by_part = dict(
        warehouse.read(table)
        .where(condition)
        .groupBy(get_stored_part_name())
        .count()
        .collect()
    )
    remaining_df = delete_where(
        warehouse.read(table, counts_by_part).withColumn(
            PART_COLUMN, get_stored_part_name()
        ),
        condition,
    )
    return replace_parts(
        table, remaining_df, F.col(PART_COLUMN), list(counts_by_part)
    ), sum(counts_by_part.values())


def backup_name(table: str, backup_date: date) -> str:
    return f"{table}_bkp_{backup_date:%Y%m%d}"


def is_backup(table: str) -> bool:
    return "_bkp_" in table


def back_up_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], backup_date: date
) -> list[str]:
    """Back up each table that has no backup for `backup_date` yet, and return the names of those tables.

    A backup exists only once it is published, so an interrupted one is simply redone on retry.
    """
    pending_tables = [
        table for table in tables if backup_name(table, backup_date) not in warehouse
    ]
    if pending_tables:
        warehouse.publish(
            *(
                replace(backup_name(table, backup_date), tables[table])
                for table in pending_tables
            )
        )
    return pending_tables


def restore_table(warehouse: Warehouse, table: str, backup_date: date) -> DataFrame:
    """Overwrite the table with its backup from `backup_date` and return the restored table."""
    if backup_name(table, backup_date) not in warehouse:
        raise LookupError(f"{table} has no backup of {backup_date:%Y-%m-%d}")
    return warehouse.publish(
        replace(table, warehouse.read(backup_name(table, backup_date)))
    )[table]


def alter_columns(
    warehouse: Warehouse,
    table: str,
    *,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    add: Mapping[str, str] | None = None,
) -> None:
    """Rewrite the table to drop, rename and add columns. New columns are appended as nulls of the given types."""
    rename, add = dict(rename or {}), add or {}
    existing_df = warehouse.read(table)
    if missing_cols := sorted({*drop, *rename} - set(existing_df.columns)):
        raise SchemaError(f"{table} has no columns {missing_cols}")
    altered_df = existing_df.drop(*drop).withColumnsRenamed(rename)
    if len({*altered_df.columns, *add}) < len(altered_df.columns) + len(add):
        raise SchemaError(f"{table} would have a column name twice")
    new_cols = {name: F.lit(None).cast(data_type) for name, data_type in add.items()}
    warehouse.publish(replace(table, altered_df.withColumns(new_cols)))


def append_by_position(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Append `df`, resolving columns by position rather than by name and casting them to the table's types.

    Fails without appending anything if a NOT NULL column contains a null.
    """
    target_df = warehouse.read(table, ())
    if len(df.columns) != len(target_df.columns):
        raise SchemaError(
            f"{table} has {len(target_df.columns)} columns, but the new rows have {len(df.columns)}"
        )
    cast_df = df.toDF(*target_df.columns).select(
        *(F.col(name).cast(data_type) for name, data_type in target_df.dtypes)
    )
    warehouse.publish(append(table, inherit_constraints(cast_df, target_df)))
