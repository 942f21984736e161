"""Roll back load files from an output folder, as if they had never been loaded.

Their rows are deleted from both the live and the history tables. The rows they superseded are restored with all their
columns, unless a remaining line has a later claim on the same key. Only partitions that lose a row are rewritten, and
the lookup of superseded rows is pruned to the partitions that match their key hash.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from enum import IntEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.codes import RECEIPT_KEY, TRANSACTION_KEY, UNMATCHED
from corretaje.defaults import RUN_TIME
from corretaje.functions import is_true
from corretaje.operators.edits import update_where
from corretaje.operators.joins import (
    attach,
    flag_matches,
    semi_join,
    materialize_keys,
    anti_join,
)
from corretaje.operators.maintenance import delete_rows, is_backup
from corretaje.operators.ordering import add_next_value
from corretaje.operators.partitions import PartitionSelection, get_partitions
from corretaje.plans.operations.loads import (
    tag_purge_effects,
    matches_file_patterns,
    purge_request_key,
)
from corretaje.plans.portfolio.withdrawing import DELETE, plan_portfolio_rollback
from corretaje.plans.rates.history import APPLIED_RATES_TABLE
from corretaje.plans.receipts.reprocessing import (
    DUPLICATE,
    PROCESSED,
    REPROCESSED_TABLE,
    find_orphaned_duplicates,
)
from corretaje.plans.settlement.instalments import (
    INSTALMENT_LAYOUT,
    INSTALMENTS_TABLE,
    get_latest_instalments,
)
from corretaje.plans.staging import store
from corretaje.plans.staging.archiving import PROCESS_ID_COLUMN, explode_assignments
from corretaje.plans.staging.store import (
    ASSIGNMENTS_TABLE,
    CLAIMS_TABLE,
    RECEIPT_VERSIONS_TABLE,
    RELOAD_NUMBER,
    get_history_table_name,
)
from corretaje.plans.staging.tables import STAGED_TRANSACTIONS
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import PORTFOLIO, RECEIPTS, TRANSACTIONS
from corretaje.sources.warehouse import TableChange, append
from corretaje.sources.workspace import materialize

RESTORED_ROWS_TABLE = "restored_rows"

# Ingestion tables that hold a load's incoming rows and have no history table.
_INBOUND_TABLES = [
    *store.FEED_TABLES.values(),
    store.FEED_QUARANTINE_TABLE,
    store.FEED_FILES_TABLE,
    store.REJECTED_TRANSACTIONS_TABLE,
    store.REJECTED_ASSIGNMENTS_TABLE,
    store.RECEIPT_HISTORY_TABLE,
    store.RECEIPTS_NOT_VALIDATED_TABLE,
    store.RECEIPT_VERSION_QUARANTINE_TABLE,
    store.RATE_QUARANTINE_TABLE,
]

# Report label and ID column of each table whose rows can be superseded.
_KIND_AND_ID_BY_TABLE = {
    TRANSACTIONS.name: ("STORED", "salestransactionseq"),
    STAGED_TRANSACTIONS.name: ("TXN", "line_id"),
    RECEIPT_VERSIONS_TABLE: ("RECIBOS", "line_id"),
}


class RollbackScope(IntEnum):
    """The tables that a rollback covers. Each scope includes the previous one."""

    STAGING = 1
    LOADED_TABLES = 2
    EVERY_TABLE = 3


def _select_row_identity(rows: DataFrame, table: str, *more: Column | str) -> DataFrame:
    kind, id_column = _KIND_AND_ID_BY_TABLE[table]
    return rows.select(
        F.lit(kind).alias("kind"), F.col(id_column).alias("id"), "batchname", *more
    )


class LoadRollback:
    """Rollback plan for files whose name matches a LIKE pattern: the `changes` and the `deleted` row count per table.

    No table is modified until the changes are published together. `effects` records the source file of each deleted
    or restored row. Backups and closed workbooks are point-in-time snapshots and are never modified.
    """

    def __init__(
        self,
        office: BackOffice,
        patterns: Sequence[str],
        scope: RollbackScope,
        run_time: datetime = RUN_TIME,
    ):
        self.changes: list[TableChange] = []
        self.deleted: dict[str, int] = {}
        self.effects: list[DataFrame] = []
        self._warehouse = office.warehouse
        self._restored = []
        is_rolled_back = is_true(matches_file_patterns(patterns))

        for table in _INBOUND_TABLES:
            self._delete(table, is_rolled_back)
        # Also delete the outcomes of lines superseded by a rolled-back line, so the feed re-evaluates them.
        self._delete(
            store.FEED_OUTCOMES_TABLE,
            is_rolled_back | matches_file_patterns(patterns, "superseded_in"),
        )
        self._withdraw_transactions(office, is_rolled_back, scope)
        if scope >= RollbackScope.LOADED_TABLES:
            self._delete(RESTORED_ROWS_TABLE, is_rolled_back)
            if RECEIPT_VERSIONS_TABLE in self._warehouse:
                self._withdraw_versions(is_rolled_back)
        if scope >= RollbackScope.EVERY_TABLE:
            self._delete(
                store.STAGED_FILES_TABLE,
                matches_file_patterns(patterns, "file_name"),
                "file_name",
            )
            if get_history_table_name(RECEIPTS.name) in self._warehouse:
                self._withdraw_receipts(
                    get_partitions(office, RECEIPTS), is_rolled_back
                )
            if REPROCESSED_TABLE in self._warehouse:
                self._withdraw_reprocessed(office, is_rolled_back)
            if INSTALMENTS_TABLE in self._warehouse:
                self._withdraw_instalments(office, is_rolled_back)
            if PORTFOLIO.name in self._warehouse:
                self._withdraw_policies(office, patterns, run_time)
            for table in set(self._warehouse) - set(self.deleted):
                is_snapshot = is_backup(table) or table.startswith("close_")
                if (
                    not is_snapshot
                    and "batchname" in self._warehouse.read(table, ()).columns
                ):
                    self._delete(table, is_rolled_back)
        if self._restored:
            restored = reduce(DataFrame.union, self._restored).withColumn(
                "request", purge_request_key(patterns)
            )
            self.changes.append(append(RESTORED_ROWS_TABLE, restored))

    def _delete(
        self, table: str, condition: Column, file_name: str = "batchname"
    ) -> None:
        if table in self._warehouse:
            change, self.deleted[table] = delete_rows(self._warehouse, table, condition)
            self.changes += [change] if self.deleted[table] else []
            deleted_rows = self._warehouse.read(table, change.dropped_parts).where(
                condition
            )
            self.effects.append(
                tag_purge_effects(
                    table, deleted_rows, is_deleted=True, file_name=file_name
                )
            )

    def _withdraw_transactions(
        self, office: BackOffice, is_rolled_back: Column, scope: RollbackScope
    ) -> None:
        should_delete_stored = is_rolled_back & F.lit(
            scope >= RollbackScope.LOADED_TABLES
        )
        is_staging = F.col("job") != store.ARCHIVE_TRANSACTIONS_JOB
        is_revoked = should_delete_stored | is_rolled_back & is_staging
        released = (
            self._freed_keys(is_rolled_back, is_revoked, is_staging)
            if CLAIMS_TABLE in self._warehouse
            else None
        )
        self._delete(CLAIMS_TABLE, is_revoked)

        live_tables = store.get_live_tables(office)
        if (
            scope >= RollbackScope.LOADED_TABLES
            and TRANSACTIONS.name not in self._warehouse
        ):
            self.changes.append(live_tables[0].deleted(should_delete_stored))
        # Only a later line supersedes a staged row. Any line supersedes a stored row or its copy, which has no line ID.
        can_restore_staged = F.isnull("last_staged") | (
            F.col("last_staged") <= F.col("line_id")
        )
        for tables, should_delete, can_restore in [
            (live_tables, should_delete_stored, F.isnull("last_claim")),
            (
                store.get_staging_tables(self._warehouse),
                is_rolled_back,
                can_restore_staged,
            ),
        ]:
            for live in tables:
                self._delete(live.table, should_delete)
                if get_history_table_name(live.table) in self._warehouse:
                    self._undo_archiving(live, released, should_delete, can_restore)

    def _freed_keys(
        self, is_rolled_back: Column, is_revoked: Column, is_staging: Column
    ) -> DataFrame:
        """Return the keys that lose a claim or a staged row, each with the latest line that still claims it, if any."""
        claims = self._warehouse.read(CLAIMS_TABLE)
        staged = [
            live.rows.where(is_rolled_back)
            for live in store.get_staging_tables(self._warehouse)
        ]
        deleted_keys = [
            rows.select(*TRANSACTION_KEY)
            for rows in (claims.where(is_revoked), *staged)
        ]
        keys = materialize_keys(reduce(DataFrame.union, deleted_keys), TRANSACTION_KEY)
        candidates = (
            store.get_partitions_by_transaction_key(self._warehouse, CLAIMS_TABLE)
            .near(keys)
            .rows.where(~is_revoked)
        )
        remaining_claims = semi_join(candidates, keys, TRANSACTION_KEY).unionByName(
            keys, allowMissingColumns=True
        )
        latest_claims = remaining_claims.groupBy(*TRANSACTION_KEY).agg(
            F.max("line_id").alias("last_claim"),
            F.max(F.when(is_staging, F.col("line_id"))).alias("last_staged"),
        )
        return materialize(latest_claims.withColumn("is_freed", F.lit(True)))

    def _undo_archiving(
        self,
        live: PartitionSelection,
        released: DataFrame,
        should_delete: Column,
        can_restore: Column,
    ) -> None:
        """Delete rolled-back history rows and move the restorable rows of `released` keys back to the live table."""
        key = live.layout.key
        should_restore = is_true(F.col("is_freed") & can_restore) & ~should_delete
        history = store.get_history_partitions(live)
        to_restore = history.near(released).with_rows(
            lambda rows: attach(rows, released, key).where(should_restore)
        )
        affected = history.where(should_delete) | to_restore
        self.deleted[history.table] = (
            affected.rows.where(should_delete).count() if affected.names else 0
        )
        if affected.names:
            joined = attach(affected.rows, released, key)
            self.changes += [
                affected.replaced_by(joined.where(~should_delete & ~should_restore)),
                live.appended(joined.where(should_restore)),
            ]
            self.effects.append(
                tag_purge_effects(
                    history.table, affected.rows.where(should_delete), is_deleted=True
                )
            )
            self.effects.append(
                tag_purge_effects(
                    live.table, joined.where(should_restore), is_deleted=False
                )
            )
            if live.table in _KIND_AND_ID_BY_TABLE:
                self._restored.append(
                    _select_row_identity(joined.where(should_restore), live.table)
                )

    def _withdraw_receipts(
        self, live: PartitionSelection, is_rolled_back: Column
    ) -> None:
        """Restore the most recently superseded rows of each receipt key that loses all its live rows."""
        keys = materialize_keys(live.rows.where(is_rolled_back), RECEIPT_KEY)
        released = anti_join(
            keys, live.near(keys).rows.where(~is_rolled_back), RECEIPT_KEY
        )
        superseded = semi_join(
            store.get_history_partitions(live).near(keys).rows.where(~is_rolled_back),
            released,
            RECEIPT_KEY,
        )
        latest_reloads = superseded.groupBy(*RECEIPT_KEY).agg(
            F.max(RELOAD_NUMBER).alias("last"), F.lit(True).alias("is_freed")
        )
        self._undo_archiving(
            live,
            materialize(latest_reloads),
            is_rolled_back,
            F.col(RELOAD_NUMBER) == F.col("last"),
        )

    def _withdraw_reprocessed(self, office: BackOffice, is_rolled_back: Column) -> None:
        """Reset receipts skipped as duplicates of a rolled-back transaction to unmatched, so they are retried."""
        duplicates = self._warehouse.read(REPROCESSED_TABLE).where(
            (F.col("estado") == DUPLICATE) & ~is_rolled_back
        )
        live = get_partitions(office, TRANSACTIONS)
        receipts = get_partitions(office, RECEIPTS)
        tables = [
            table
            for table in (live, store.get_history_partitions(live))
            if table.table in self._warehouse
        ]
        stored = reduce(
            DataFrame.union,
            (table.near(duplicates).rows.drop(PROCESS_ID_COLUMN) for table in tables),
        )
        orphaned_ids = materialize_keys(
            find_orphaned_duplicates(duplicates, stored, is_rolled_back), ["id"]
        )

        affected = receipts.where(is_rolled_back) | receipts.holding(
            orphaned_ids, ["id"]
        )
        rows = flag_matches(
            affected.rows.where(~is_rolled_back), orphaned_ids, ["id"], "waits"
        )
        should_retry = F.col("waits") & (F.col("estadoreg") == PROCESSED)
        self.changes.append(
            affected.replaced_by(
                update_where(rows, should_retry, {"estadoreg": F.lit(UNMATCHED)})
            )
        )
        self._note_deleted({RECEIPTS.name: affected.rows.where(is_rolled_back)})
        self.effects.append(
            tag_purge_effects(RECEIPTS.name, rows.where(should_retry), is_deleted=False)
        )

    def _withdraw_instalments(self, office: BackOffice, is_rolled_back: Column) -> None:
        """Delete rolled-back instalments and restore each from its latest line in the remaining files, if any."""
        stored = PartitionSelection.of(
            self._warehouse, INSTALMENTS_TABLE, INSTALMENT_LAYOUT
        )
        key = INSTALMENT_LAYOUT.key
        self._delete(INSTALMENTS_TABLE, is_rolled_back)
        if self.deleted[INSTALMENTS_TABLE]:
            deleted_keys = materialize_keys(stored.rows.where(is_rolled_back), key)
            restored = materialize(
                semi_join(
                    get_latest_instalments(office.lines.where(~is_rolled_back)),
                    deleted_keys,
                    key,
                )
            )
            self.changes.append(stored.appended(restored))
            self.effects.append(
                tag_purge_effects(INSTALMENTS_TABLE, restored, is_deleted=False)
            )

    def _withdraw_policies(
        self, office: BackOffice, patterns: Sequence[str], run_time: datetime
    ) -> None:
        """Roll back the portfolio. Rows whose rates change are reported as restored."""
        (changes, rows), should_delete = (
            plan_portfolio_rollback(office, patterns, run_time),
            F.col("accion") == DELETE,
        )
        self.changes += changes
        rows = rows.withColumnRenamed("modif_source", "batchname")
        deleted_by_table = {PORTFOLIO.name: rows.where(should_delete)}
        if APPLIED_RATES_TABLE in self._warehouse:
            deleted_by_table[APPLIED_RATES_TABLE] = self._warehouse.read(
                APPLIED_RATES_TABLE
            ).where(matches_file_patterns(patterns))
        self._note_deleted(deleted_by_table)
        self.effects.append(
            tag_purge_effects(
                PORTFOLIO.name, rows.where(~should_delete), is_deleted=False
            )
        )

    def _note_deleted(self, deleted_by_table: Mapping[str, DataFrame]) -> None:
        self.deleted |= {
            table: rows.count() for table, rows in deleted_by_table.items()
        }
        self.effects += [
            tag_purge_effects(table, rows, is_deleted=True)
            for table, rows in deleted_by_table.items()
        ]

    def _withdraw_versions(self, is_rolled_back: Column) -> None:
        tables = store.get_version_tables(self._warehouse)
        deleted_by_table = {
            versions.table: versions.rows.where(is_rolled_back).drop(PROCESS_ID_COLUMN)
            for versions in tables
        }
        self._note_deleted(deleted_by_table)
        changes, restored = store.rebuild_version_chains(
            self._warehouse, DataFrame.union(*deleted_by_table.values()), is_rolled_back
        )
        self.changes += changes
        self.effects.append(
            tag_purge_effects(RECEIPT_VERSIONS_TABLE, restored, is_deleted=False)
        )
        self._restored.append(_select_row_identity(restored, RECEIPT_VERSIONS_TABLE))


def _union_with_history(office: BackOffice, table: str, live: DataFrame) -> DataFrame:
    rows = live.withColumn("place", F.lit("LIVE"))
    if get_history_table_name(table) not in office.warehouse:
        return rows
    history = office.warehouse.read(get_history_table_name(table)).withColumn(
        "place", F.lit("HIST")
    )
    return rows.unionByName(history, allowMissingColumns=True)


def _get_stored_copies(office: BackOffice) -> DataFrame:
    warehouse = office.warehouse
    key = ["salestransactionseq"]
    assignments = (
        warehouse.read(ASSIGNMENTS_TABLE)
        if ASSIGNMENTS_TABLE in warehouse
        else explode_assignments(office.transactions)
    )
    counts = (
        _union_with_history(office, ASSIGNMENTS_TABLE, assignments)
        .groupBy(*key, "place")
        .count()
    )
    rows = attach(
        _union_with_history(office, TRANSACTIONS.name, office.transactions),
        counts,
        [*key, "place"],
    )
    rows = rows.withColumn("n_assignments", F.coalesce("count", F.lit(0)))
    if CLAIMS_TABLE not in warehouse:
        return rows.withColumn("successor", F.lit(None).cast("bigint"))
    first_claims = (
        warehouse.read(CLAIMS_TABLE)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min("line_id").alias("successor"))
    )
    return attach(rows, first_claims, TRANSACTION_KEY)


def get_loaded_copies(office: BackOffice) -> DataFrame:
    """Return every stored transaction, staged line and receipt version with its `place` and `replaced_by` line ID."""
    warehouse = office.warehouse
    copies = {TRANSACTIONS.name: _get_stored_copies(office)}
    if (table := STAGED_TRANSACTIONS.name) in warehouse:
        lines = _union_with_history(office, table, warehouse.read(table))[
            [*TRANSACTION_KEY, "line_id", "batchname", "place"]
        ]
        copies[table] = add_next_value(lines, TRANSACTION_KEY, "line_id", "successor")
    if (table := RECEIPT_VERSIONS_TABLE) in warehouse:
        copies[table] = _union_with_history(
            office, table, warehouse.read(table)
        ).withColumnRenamed(PROCESS_ID_COLUMN, "successor")

    def select_report_columns(table: str, rows: DataFrame) -> DataFrame:
        replaced_by = F.when(F.col("place") == "HIST", F.col("successor")).alias(
            "replaced_by"
        )
        assignment_count = (
            "n_assignments" if table == TRANSACTIONS.name else F.lit(None)
        )
        return _select_row_identity(rows, table, "place", replaced_by, assignment_count)

    return reduce(
        DataFrame.union,
        (select_report_columns(table, rows) for table, rows in copies.items()),
    )


def flag_restored(
    copies: DataFrame, office: BackOffice, patterns: Sequence[str]
) -> DataFrame:
    """Add a `restored` flag: whether a copy is live because the files matching these patterns were rolled back."""
    if RESTORED_ROWS_TABLE not in office.warehouse:
        return copies.withColumn("restored", F.lit(False))
    restored = office.warehouse.read(RESTORED_ROWS_TABLE).where(
        F.col("request") == purge_request_key(patterns)
    )
    return flag_matches(
        copies,
        restored.withColumn("place", F.lit("LIVE")),
        ["id", "kind", "place"],
        "restored",
    )
