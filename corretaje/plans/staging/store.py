"""The published tables that loads write to, and the multi-table changes that keep them consistent.

Every row records its source file name. Every line that claims a transaction key is recorded in `transaction_claims`,
whether or not there was an existing row to archive. Together, these make it possible to roll back a load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.operators.joins import semi_join, materialize_keys
from corretaje.operators.partitions import (
    TABLE_LAYOUTS,
    PartitionLayout,
    PartitionSelection,
    get_partitions,
)
from corretaje.plans.staging.archiving import (
    PROCESS_ID_COLUMN,
    RECEIPT_VERSION_KEY,
    VERSION_COLUMNS,
    explode_assignments,
    with_successor,
)
from corretaje.plans.staging.tables import (
    STAGE_KEY,
    STAGED_ASSIGNMENTS,
    STAGED_TRANSACTIONS,
)
from corretaje.sources.back_office import BackOffice
from corretaje.sources.feeds import LAYOUTS
from corretaje.sources.schemas import TRANSACTIONS
from corretaje.sources.warehouse import TableChange, Warehouse, append
from corretaje.sources.workspace import materialize

ASSIGNMENTS_TABLE = "cs_transactionassignment"
CLAIMS_TABLE = "transaction_claims"
STAGED_FILES_TABLE = "staged_files"
FEED_TABLES = {kind: f"feed_{kind.lower()}" for kind in LAYOUTS}
FEED_QUARANTINE_TABLE = "feed_quarantine"
FEED_OUTCOMES_TABLE = "feed_outcomes"
FEED_FILES_TABLE = "feed_files"
REJECTED_TRANSACTIONS_TABLE = "rejected_transaction_lines"
REJECTED_ASSIGNMENTS_TABLE = "rejected_assignment_lines"
RECEIPT_HISTORY_TABLE = "receipt_history"
RECEIPTS_NOT_VALIDATED_TABLE = "receipts_not_validated"
RECEIPT_VERSIONS_TABLE = "receipt_versions"
RECEIPT_VERSION_QUARANTINE_TABLE = "receipt_version_quarantine"
RATE_QUARANTINE_TABLE = "special_rate_quarantine"

# Job names recorded in `transaction_claims` and `staged_files`. The archive job does not modify the staging tables.
ARCHIVE_TRANSACTIONS_JOB = "archive_transactions"
STAGE_FEED_JOB = "stage_feed"
LOAD_TRANSACTIONS_JOB = "load_transactions"
STAGE_TRANSACTIONS_JOB = "stage_transactions"
STAGE_ASSIGNMENTS_JOB = "stage_assignments"

# Receipt history column: the 1-based number of the reload that replaced the row.
RELOAD_NUMBER = "reload_number"


def get_history_table_name(table: str) -> str:
    return f"{table}_hist"


def get_partitions_by_transaction_key(
    warehouse: Warehouse, table: str
) -> PartitionSelection:
    """Return the partitions of a staging or history table that is partitioned by transaction key."""
    return PartitionSelection.of(warehouse, table, PartitionLayout(TRANSACTION_KEY))


def get_history_partitions(live: PartitionSelection) -> PartitionSelection:
    """Return a table's history partitions. Each load appends a part, and parts are compacted by key hash."""
    return PartitionSelection.of(
        live.warehouse,
        get_history_table_name(live.table),
        PartitionLayout(live.layout.key),
    )


def get_staging_tables(warehouse: Warehouse) -> list[PartitionSelection]:
    tables = (STAGED_TRANSACTIONS.name, STAGED_ASSIGNMENTS.name)
    return [
        get_partitions_by_transaction_key(warehouse, table)
        for table in tables
        if table in warehouse
    ]


def get_live_tables(office: BackOffice) -> list[PartitionSelection]:
    """Return the live transaction and assignment tables, both partitioned by month and transaction key."""
    assignments = PartitionSelection.of(
        office.warehouse, ASSIGNMENTS_TABLE, TABLE_LAYOUTS[TRANSACTIONS.name]
    )
    return [
        get_partitions(office, TRANSACTIONS),
        assignments.starting_from(lambda: explode_assignments(office.transactions)),
    ]


def read_staged_candidates(warehouse: Warehouse, lines: DataFrame) -> DataFrame | None:
    """Read the staged transactions that may share a key with `lines`, or return None if nothing was ever staged."""
    table = STAGED_TRANSACTIONS.name
    return (
        get_partitions_by_transaction_key(warehouse, table).near(lines).rows
        if table in warehouse
        else None
    )


def get_allocated_keys(office: BackOffice) -> list[DataFrame]:
    """Return the keys of all live, staged and archived transactions. Credits reference them, so none may be reused."""
    key_column_by_table = {
        get_history_table_name(TRANSACTIONS.name): "salestransactionseq",
        STAGED_TRANSACTIONS.name: STAGE_KEY,
        get_history_table_name(STAGED_TRANSACTIONS.name): STAGE_KEY,
    }
    published_keys = [
        rows.select(column)
        for table, column in key_column_by_table.items()
        for rows in office.published(table)
    ]
    return [office.transactions.select("salestransactionseq"), *published_keys]


def add_transactions(office: BackOffice, rows: DataFrame) -> list[TableChange]:
    """Build the changes that insert live transactions, and their assignments if the assignments table exists."""
    transactions, assignments = get_live_tables(office)
    changes = transactions.extended(rows, TRANSACTIONS.required)
    return (
        [*changes, assignments.appended(explode_assignments(rows))]
        if ASSIGNMENTS_TABLE in office.warehouse
        else changes
    )


def with_process_id(rows: DataFrame, process_id: int) -> DataFrame:
    return rows.withColumn(PROCESS_ID_COLUMN, F.lit(process_id).cast("bigint"))


def archive_keys(
    tables: list[PartitionSelection], keys: DataFrame, process_id: int
) -> list[TableChange]:
    """Build the changes that move rows with the given transaction keys from each table to its history table."""
    changes = []
    for live in tables:
        deletion, archived_rows = live.taken_out(keys, TRANSACTION_KEY)
        changes += [
            deletion,
            append(
                get_history_table_name(live.table),
                with_process_id(archived_rows, process_id),
            ),
        ]
    return changes


def claim_keys(lines: DataFrame, job: str, process_id: int) -> TableChange:
    claims = lines.select(
        *TRANSACTION_KEY,
        F.col("id").alias("line_id"),
        "batchname",
        F.lit(job).alias("job"),
    )
    return append(CLAIMS_TABLE, with_process_id(claims, process_id))


def record_staged_files(lines: DataFrame, job: str) -> TableChange:
    """Record which job staged each file. The record survives a staging purge, so the same job can restage the file."""
    return append(
        STAGED_FILES_TABLE,
        lines.select(
            F.col("batchname").alias("file_name"), F.lit(job).alias("job")
        ).distinct(),
    )


def get_version_tables(warehouse: Warehouse) -> list[PartitionSelection]:
    """Return the live and history tables for receipt versions."""
    live = PartitionSelection.of(
        warehouse, RECEIPT_VERSIONS_TABLE, PartitionLayout(RECEIPT_VERSION_KEY)
    )
    return [live, get_history_partitions(live)]


def rebuild_version_chains(
    warehouse: Warehouse, versions: DataFrame, is_gone: Column
) -> tuple[list[TableChange], DataFrame]:
    """Insert the given receipt versions, or delete those matching `is_gone`, and recompute successors for their keys.

    Returns the changes and the records restored from history. Other keys are not processed, and a stored record is
    moved only if its successor has changed.
    """
    versions, (live, history) = materialize(
        versions.select(VERSION_COLUMNS)
    ), get_version_tables(warehouse)
    records = versions.where(~is_gone).withColumns(
        {"was": F.lit(None).cast("bigint"), "is_new": F.lit(True)}
    )
    if RECEIPT_VERSIONS_TABLE in warehouse:
        stored = history.near(versions).rows.unionByName(
            live.near(versions).rows, allowMissingColumns=True
        )
        retained = semi_join(
            stored.where(~is_gone), versions, RECEIPT_VERSION_KEY
        ).withColumnRenamed(PROCESS_ID_COLUMN, "was")
        records = materialize(
            records.unionByName(retained.withColumn("is_new", F.lit(False)))
        )
    upserts = materialize(
        with_successor(records).where(
            F.col("is_new") | ~F.col(PROCESS_ID_COLUMN).eqNullSafe(F.col("was"))
        )
    )

    changes = []
    record_key = [*RECEIPT_VERSION_KEY, "line_id"]
    if RECEIPT_VERSIONS_TABLE in warehouse:
        stale_keys = materialize_keys(
            upserts.where(~F.col("is_new"))
            .select(record_key)
            .union(versions.where(is_gone)[record_key]),
            record_key,
        )
        changes = [
            table.taken_out(stale_keys, record_key)[0] for table in (live, history)
        ]
    is_live = F.col(PROCESS_ID_COLUMN).isNull()
    changes.append(live.appended(upserts.where(is_live).select(VERSION_COLUMNS)))
    changes.append(
        history.appended(
            upserts.where(~is_live).select(PROCESS_ID_COLUMN, *VERSION_COLUMNS)
        )
    )
    return changes, upserts.where(is_live & ~F.col("is_new"))
