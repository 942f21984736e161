"""Entry points for back-office operations."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.defaults import RUN_TIME
from corretaje.functions.dates import Months
from corretaje.operators.edits import delete_where, except_distinct
from corretaje.operators.maintenance import (
    back_up_tables,
    backup_name,
    delete_rows,
    filter_new_rows,
    restore_table,
)
from corretaje.operators.partitions import TABLE_LAYOUTS, get_partitions
from corretaje.operators.search import SearchCriteria
from corretaje.plans.operations import chains, loads, logs, runs
from corretaje.plans.rates.history import get_rate_history_tables
from corretaje.plans.staging import store
from corretaje.plans.staging.withdrawing import RollbackScope, LoadRollback
from corretaje.sources import schemas
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import Table
from corretaje.sources.warehouse import TableChange, append, replace
from corretaje.sources.workspace import materialize

CHAIN_CONTROL_TABLE = "load_chain_control"
CHAIN_WARNINGS_TABLE = "load_chain_warnings"
PROCESS_LOG_TABLE = "process_log"

_BAD_LOAD_PATTERNS = ("%MVREC%202311%", "%OC_202310%")
_FEED_TABLES = (schemas.RECEIPTS, schemas.MOVEMENTS, schemas.LINES)
_LOADED_TABLES = (*_FEED_TABLES, schemas.TRANSACTIONS)

IBERIAN_AGENTS = SearchCriteria(
    like={"positionname": "%-0%"}, among={"businessunit": ["Spain", "Portugal"]}
)


def load_chain_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    expected_files: int = chains.EXPECTED_FILES,
    exact_names: bool = False,
) -> DataFrame:
    """Replay all file arrival and step status events to compute each load chain's state. Returns the control table.

    Ignored events are written to `load_chain_warnings`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    events = chains.extract_chain_events(office.records)
    replayed = materialize(
        chains.replay_events(
            events, expected_files=expected_files, exact_names=exact_names
        )
    )
    changes = [
        replace(
            CHAIN_CONTROL_TABLE,
            chains.build_control_rows(chains.summarise_chains(replayed)),
        ),
        replace(CHAIN_WARNINGS_TABLE, chains.build_warnings(replayed)),
    ]
    return office.warehouse.publish(*changes)[CHAIN_CONTROL_TABLE]


def last_pay_run(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the pay run used to close each period: the last one posted before the period was finalised."""
    return runs.find_definitive_runs(BackOffice(spark, data_dir).records, run_time)


def pay_run_for_period(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the calculation run to use for settling each period."""
    office = BackOffice(spark, data_dir)
    return runs.get_latest_pay_runs(office.records, office.catalog, months)


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period, calendar and processing unit names for every calculation run."""
    office = BackOffice(spark, data_dir)
    return runs.enrich_runs_with_names(office.records, office.catalog)


def gated_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new messages whose log level was enabled to `process_log`, numbered per process. Returns the full log."""
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    enabled_messages = logs.filter_enabled_messages(
        logs.extract_messages(office.records), office.catalog
    )
    new_messages = filter_new_rows(
        enabled_messages, warehouse, [PROCESS_LOG_TABLE], {"id": "id"}
    )
    existing_log = (
        warehouse.read(PROCESS_LOG_TABLE) if PROCESS_LOG_TABLE in warehouse else None
    )
    warehouse.publish(
        append(PROCESS_LOG_TABLE, logs.number_messages(new_messages, existing_log))
    )
    return warehouse.read(PROCESS_LOG_TABLE)


def log_window(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2024, 7, 15, 12),
    day: date | None = None,
    include: str = "%_MVREC_%",
    exclude: str | None = "%Insertados%",
) -> DataFrame:
    """Return messages from `since` onward, optionally for one `day`, that are LIKE `include` and NOT LIKE `exclude`.

    The defaults select messages from the receipt loads, excluding routine inserts.
    """
    return logs.window(
        logs.extract_messages(BackOffice(spark, data_dir).records),
        since,
        day,
        include,
        exclude,
    )


def login_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    after: datetime = datetime(2023, 11, 15, 12, 30),
    excluded_user: str = codes.ADMIN_USER,
    limit: int = 100,
) -> DataFrame:
    """Return the first logins and logouts after a timestamp, excluding the administrator by default."""
    return logs.get_first_logins(
        BackOffice(spark, data_dir).records, after, excluded_user, limit
    )


def tagged_text_search(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = ("poliza", "700001")
) -> DataFrame:
    """Count matches for each term by process or file, across log messages, raw lines and receipt operation codes."""
    office = BackOffice(spark, data_dir)
    sources = {
        "LOG": logs.extract_messages(office.records).select("texto", "proceso"),
        "FILE": office.lines.select("linea", "batchname"),
        "RECEIPT": office.receipts.select("cod_operacion", "batchname"),
    }
    return logs.count_term_matches(sources, terms)


def pattern_search(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = schemas.AGENTS.name,
    wanted: SearchCriteria = IBERIAN_AGENTS,
) -> DataFrame:
    """Filter any table by patterns, value lists and bounds. Returns the Iberian agents by default."""
    return (
        BackOffice(spark, data_dir)
        .read(schemas.TABLES[table])
        .where(wanted.condition())
    )


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every load file with its row count per table, to help decide what to purge or reload."""
    office = BackOffice(spark, data_dir)
    return loads.build_file_inventory(
        office.receipts,
        office.transactions,
        office.movements,
        office.lines,
        office.portfolio,
    )


def _build_delete_change(
    office: BackOffice, table: Table, condition: Column
) -> TableChange:
    """Build a change that deletes matching rows. A published table keeps its partitions; only affected ones are rewritten."""
    if table.name in office.warehouse:
        return delete_rows(office.warehouse, table.name, condition)[0]
    if table.name in TABLE_LAYOUTS:
        return get_partitions(office, table).deleted(condition)
    return replace(table.name, delete_where(office.read(table), condition))


def _purge(
    office: BackOffice,
    tables: Sequence[Table],
    condition: Column,
    changes: Sequence[TableChange],
) -> DataFrame:
    before = {table.name: office.read(table) for table in tables}
    office.warehouse.publish(*changes)
    return loads.summarise_purge(
        before, {name: office.warehouse.read(name) for name in before}, condition
    )


def preview_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patterns: Sequence[str] = _BAD_LOAD_PATTERNS,
) -> DataFrame:
    """Dry-run `purge_batch`: count the rows that would be deleted and restored, per table and file.

    No data is modified. Use it to spot patterns that match more files than intended, and to see every downstream table
    that a load has reached.
    """
    office = BackOffice(spark, data_dir, out_dir)
    is_purged = loads.matches_file_patterns(patterns)
    unpublished = [
        table for table in _LOADED_TABLES if table.name not in office.warehouse
    ]
    source_effects = [
        loads.tag_purge_effects(
            table.name, office.read(table).where(is_purged), is_deleted=True
        )
        for table in unpublished
    ]
    return loads.count_effects_per_file(
        [
            *source_effects,
            *LoadRollback(office, patterns, RollbackScope.EVERY_TABLE).effects,
        ]
    )


def purge_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patterns: Sequence[str] = _BAD_LOAD_PATTERNS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete the loads whose file name matches one of the LIKE patterns, from all tables at once.

    This covers every table in the output directory that records its source file (staging, reject, history and queue
    tables), but not backups. Rows superseded by the purged loads are restored. If a job has published the portfolio to
    the directory, it is rolled back as in `revert_portfolio_load`. Returns row counts for the four source tables.
    """
    office = BackOffice(spark, data_dir, out_dir)
    is_purged = loads.matches_file_patterns(patterns)
    initial_changes = [
        _build_delete_change(office, table, is_purged)
        for table in _FEED_TABLES
        if table.name not in office.warehouse
    ]
    rollback = LoadRollback(office, patterns, RollbackScope.EVERY_TABLE, run_time)
    return _purge(
        office, _LOADED_TABLES, is_purged, [*initial_changes, *rollback.changes]
    )


def purge_line(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line: str = codes.CREDIT_LINE,
) -> DataFrame:
    """Delete a line of business from the portfolio and its feed, ahead of a new initial load. Returns row counts."""
    office = BackOffice(spark, data_dir, out_dir)
    tables = [schemas.PORTFOLIO, schemas.MOVEMENTS]
    matches_line = F.col("ramo") == line
    return _purge(
        office,
        tables,
        matches_line,
        [_build_delete_change(office, table, matches_line) for table in tables],
    )


def lay_out_tables(
    spark: SparkSession, data_dir: str, out_dir: str, *, min_share: float = 0.0
) -> DataFrame:
    """Compact the large tables in the output directory, resizing partitions and merging those added by daily loads.

    This includes their history tables, the transaction key claims and the special rate history, where a rollback can
    then look up a key by its hash. A month is rewritten only if it has appended or badly sized partitions that hold at
    least `min_share` of its rows. The data is unchanged. Returns each table's partition count before and after.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    tables = [
        get_partitions(office, table) for table in (schemas.RECEIPTS, schemas.PORTFOLIO)
    ]
    tables += [*store.get_live_tables(office), *store.get_staging_tables(warehouse)]
    tables += [store.get_history_partitions(live_table) for live_table in tables]
    tables += [
        *store.get_version_tables(warehouse),
        store.get_partitions_by_transaction_key(warehouse, store.CLAIMS_TABLE),
        *get_rate_history_tables(warehouse),
    ]
    published = [partitions for partitions in tables if partitions.table in warehouse]
    warehouse.publish(
        *(
            change
            for partitions in published
            for change in partitions.compacted(min_share)
        )
    )
    counts = [
        (
            partitions.table,
            len(partitions.names),
            len(warehouse.folders(partitions.table)),
        )
        for partitions in published
    ]
    return spark.createDataFrame(
        counts, "table_name string, n_before bigint, n_after bigint"
    )


def snapshot_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = (
        schemas.PORTFOLIO.name,
        schemas.RATE_PLANS.name,
        schemas.DOCUMENTS.name,
    ),
    day: date = RUN_TIME.date(),
) -> DataFrame:
    """Back up each table that has no backup for `day` yet. Returns the row count read back from each backup."""
    office = BackOffice(spark, data_dir, out_dir)
    newly_backed_up = back_up_tables(
        office.warehouse,
        {name: office.read(schemas.TABLES[name]) for name in tables},
        day,
    )
    row_counts = [
        office.warehouse.read(backup_name(name, day)).agg(
            F.lit(name).alias("table_name"),
            F.lit(backup_name(name, day)).alias("backup"),
            F.lit(name in newly_backed_up).alias("is_new"),
            F.count("*").alias("n_rows"),
        )
        for name in tables
    ]
    return reduce(DataFrame.union, row_counts)


def changes_since_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    table: str,
    day: date,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows of a table that are missing from its backup for `day`, excluding the `ignore` columns."""
    office = BackOffice(spark, data_dir, out_dir)
    table_def = schemas.TABLES[table]
    compare_columns = [name for name in table_def.columns if name not in ignore]
    return except_distinct(
        office.read(table_def),
        office.warehouse.read(backup_name(table, day)),
        compare_columns,
    )


def snapshot_restore(
    spark: SparkSession, data_dir: str, out_dir: str, *, table: str, day: date
) -> DataFrame:
    """Restore a table from its backup for `day` and return it."""
    return restore_table(BackOffice(spark, data_dir, out_dir).warehouse, table, day)
