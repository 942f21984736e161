"""Upsert a batch of receipts, at a cost that scales with the batch size rather than the full history."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.codes import RECEIPT_KEY
from corretaje.functions import is_true
from corretaje.functions.dates import timestamp_literal
from corretaje.operators.edits import table_checksum
from corretaje.operators.joins import flag_matches, materialize_keys, anti_join
from corretaje.operators.ordering import get_max_key
from corretaje.operators.partitions import PartitionSelection
from corretaje.plans.staging.store import RELOAD_NUMBER, get_history_table_name
from corretaje.sources.schemas import RECEIPTS
from corretaje.sources.warehouse import TableChange, append, get_run_part_name
from corretaje.sources.workspace import materialize

RELOAD_COUNTS = "receipt_reload_counts"

_LOADED_ROW_KEY = ["id", "batchname"]


class ReceiptReload(NamedTuple):
    """A batch of receipts to upsert.

    `rows` is the full batch and `unstored` is the subset not stored yet. `flag` adds an `is_loaded` column to a
    DataFrame, marking the rows that belong to the batch.
    """

    name: str
    rows: DataFrame
    unstored: DataFrame | None
    flag: Callable[[DataFrame], DataFrame]


def build_reload_from_latest_rows(
    partitions: PartitionSelection, loaded_from: datetime
) -> ReceiptReload:
    is_new = F.col("createdate") >= timestamp_literal(loaded_from)
    batch = partitions.rows.where(is_new)
    return ReceiptReload(
        get_run_part_name(loaded_from),
        batch,
        None,
        lambda df: df.withColumn("is_loaded", is_true(is_new)),
    )


def build_reload_from_new_rows(
    partitions: PartitionSelection, batch: DataFrame
) -> ReceiptReload:
    batch = materialize(RECEIPTS.conform(batch))
    new_rows = materialize(
        anti_join(batch, partitions.near(batch).rows, _LOADED_ROW_KEY)
    )
    name = f"load-{table_checksum(batch)}"
    return ReceiptReload(
        name,
        batch,
        new_rows,
        lambda df: flag_matches(df, batch, _LOADED_ROW_KEY, "is_loaded"),
    )


def upsert_receipts(
    partitions: PartitionSelection, reload: ReceiptReload
) -> list[TableChange]:
    """Return the table changes that delete superseded rows, append new rows, and record deleted and appended counts.

    Deleted rows are archived so that they can be restored if the batch is purged.
    """
    warehouse = partitions.warehouse
    history_table = get_history_table_name(RECEIPTS.name)
    reload_number = 1 + (
        get_max_key(warehouse.read(history_table).select(RELOAD_NUMBER))
        if history_table in warehouse
        else 0
    )
    keys = materialize_keys(reload.rows, RECEIPT_KEY)
    is_replaced = F.col("is_resent") & ~F.col("is_loaded")

    def add_reload_flags(df: DataFrame) -> DataFrame:
        return flag_matches(reload.flag(df), keys, RECEIPT_KEY, "is_resent")

    affected_partitions = partitions.near(keys).with_rows(
        lambda df: add_reload_flags(df).where(is_replaced)
    )
    flagged = add_reload_flags(affected_partitions.rows)
    deleted = materialize(
        flagged.where(is_replaced).select(
            *RECEIPTS.columns, F.lit(reload_number).alias(RELOAD_NUMBER)
        )
    )
    changes = [
        affected_partitions.replaced_by(flagged.where(~is_replaced)),
        append(history_table, deleted),
    ]
    if reload.unstored is not None:
        changes.append(partitions.appended(reload.unstored))
    # A rerun has nothing left to delete, so keep the counts from the first run.
    if not warehouse.has_part(RELOAD_COUNTS, reload.name):
        batch_stats = {
            "n_appended": reload.rows.agg(F.count("*")).scalar(),
            "load": F.lit(reload.name),
        }
        counts = deleted.agg(F.count("*").alias("n_deleted")).withColumns(batch_stats)
        changes.append(append(RELOAD_COUNTS, counts, part=reload.name))
    return changes
