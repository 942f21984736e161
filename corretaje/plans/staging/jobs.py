"""The four staging jobs for typed lines. Each publishes its tables atomically and records which files it staged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.operators.joins import flag_matches, anti_join
from corretaje.operators.maintenance import delete_keys, filter_new_rows
from corretaje.operators.ordering import allocate_keys
from corretaje.plans.staging import feed, store, tables
from corretaje.plans.staging.archiving import get_latest_lines
from corretaje.plans.staging.store import (
    FEED_OUTCOMES_TABLE,
    REJECTED_ASSIGNMENTS_TABLE,
    REJECTED_TRANSACTIONS_TABLE,
    get_history_table_name,
)
from corretaje.plans.staging.tables import (
    STAGE_KEY,
    STAGED_ASSIGNMENTS,
    STAGED_TRANSACTIONS,
)
from corretaje.sources.back_office import BackOffice
from corretaje.sources.feeds import read_feed
from corretaje.sources.schemas import TRANSACTIONS, identity_mapping
from corretaje.sources.warehouse import append
from corretaje.sources.workspace import materialize

_KEYED_LINE_MAPPING = {**tables.TRANSACTION_LINE_MAPPING, **identity_mapping(STAGE_KEY)}


def get_unprocessed_lines(
    office: BackOffice, kind: str, *processed_tables: str
) -> DataFrame:
    """Return the typed lines of a kind whose id is not a `line_id` in any of `processed_tables`."""
    return read_feed(
        filter_new_rows(
            office.lines, office.warehouse, processed_tables, {"line_id": "id"}
        ),
        kind,
    )


def unstaged_transaction_lines(office: BackOffice, *retried: str) -> DataFrame:
    """Return the TXN lines no staging job has processed. Feed statuses listed in `retried` count as unprocessed."""
    staging_table = STAGED_TRANSACTIONS.name
    lines = get_unprocessed_lines(
        office,
        "TXN",
        staging_table,
        get_history_table_name(staging_table),
        REJECTED_TRANSACTIONS_TABLE,
    )
    if FEED_OUTCOMES_TABLE not in office.warehouse:
        return lines
    return anti_join(
        lines,
        office.warehouse.read(FEED_OUTCOMES_TABLE).where(
            ~F.col("status").isin(*retried)
        ),
        ["id"],
    )


def unstaged_assignment_lines(office: BackOffice) -> DataFrame:
    staging_table = STAGED_ASSIGNMENTS.name
    return get_unprocessed_lines(
        office,
        "ASIG",
        staging_table,
        get_history_table_name(staging_table),
        REJECTED_ASSIGNMENTS_TABLE,
    )


def _with_stage_keys(office: BackOffice, lines: DataFrame) -> DataFrame:
    return allocate_keys(lines, ["id"], STAGE_KEY, *store.get_allocated_keys(office))


def insert_transactions(office: BackOffice, lines: DataFrame) -> None:
    """Append all valid lines to the staging table, keeping any existing rows with the same key."""
    accepted, rejected = tables.split_valid_and_rejected(
        lines, STAGED_TRANSACTIONS, tables.TRANSACTION_LINE_MAPPING
    )
    staged_rows = STAGED_TRANSACTIONS.shape(
        _with_stage_keys(office, accepted), _KEYED_LINE_MAPPING
    )
    office.warehouse.publish(
        store.get_partitions_by_transaction_key(
            office.warehouse, STAGED_TRANSACTIONS.name
        ).appended(staged_rows),
        append(REJECTED_TRANSACTIONS_TABLE, rejected),
        store.record_staged_files(lines, store.STAGE_TRANSACTIONS_JOB),
    )


def replace_transactions(office: BackOffice, lines: DataFrame, process_id: int) -> None:
    """Upsert valid lines by transaction key. The latest version of each key is staged; older ones go to history."""
    warehouse = office.warehouse
    table = STAGED_TRANSACTIONS.name
    accepted, rejected = tables.split_valid_and_rejected(
        lines, STAGED_TRANSACTIONS, tables.TRANSACTION_LINE_MAPPING
    )
    keyed = _with_stage_keys(office, accepted)
    keyed = materialize(
        flag_matches(
            keyed,
            get_latest_lines(keyed, store.read_staged_candidates(warehouse, keyed)),
            ["id"],
            "is_last",
        )
    )
    latest = keyed.where("is_last")
    superseded = keyed.where("NOT is_last")
    warehouse.publish(
        *store.archive_keys(store.get_live_tables(office), keyed, process_id),
        *store.archive_keys(store.get_staging_tables(warehouse), latest, process_id),
        store.get_partitions_by_transaction_key(warehouse, table).appended(
            STAGED_TRANSACTIONS.shape(latest, _KEYED_LINE_MAPPING)
        ),
        append(
            get_history_table_name(table),
            store.with_process_id(
                STAGED_TRANSACTIONS.shape(superseded, _KEYED_LINE_MAPPING), process_id
            ),
        ),
        append(REJECTED_TRANSACTIONS_TABLE, rejected),
        store.claim_keys(keyed, store.LOAD_TRANSACTIONS_JOB, process_id),
        store.record_staged_files(lines, store.LOAD_TRANSACTIONS_JOB),
    )


def feed_transactions(
    office: BackOffice, lines: DataFrame, process_id: int, part: str | None = None
) -> None:
    """Stage the latest valid feed line per key. Outcomes are written to the given `part` of their table."""
    warehouse = office.warehouse
    validated_lines = materialize(
        feed.validate_transaction_lines(lines, office.catalog, office.positions)
    )
    valid_lines = feed.filter_valid_lines(validated_lines)
    latest_lines = get_latest_lines(
        valid_lines, store.read_staged_candidates(warehouse, valid_lines)
    )
    staged_lines = _with_stage_keys(
        office, valid_lines.join(latest_lines.select("id"), "id", "left_semi")
    )
    rows_by_table = feed.build_staging_rows(staged_lines)

    with warehouse.publication() as publication:
        archived = publication.write(
            *store.archive_keys(
                store.get_live_tables(office) + store.get_staging_tables(warehouse),
                staged_lines,
                process_id,
            ),
            *(
                store.get_partitions_by_transaction_key(warehouse, table).appended(rows)
                for table, rows in rows_by_table.items()
            ),
            append(
                REJECTED_TRANSACTIONS_TABLE, feed.get_rejected_lines(validated_lines)
            ),
            store.claim_keys(staged_lines, store.STAGE_FEED_JOB, process_id),
            store.record_staged_files(validated_lines, store.STAGE_FEED_JOB),
        )[get_history_table_name(TRANSACTIONS.name)]
        outcomes = feed.build_line_outcomes(
            validated_lines,
            flag_matches(staged_lines, archived, TRANSACTION_KEY, "replaces"),
            latest_lines,
        )
        written_outcomes = publication.write(
            append(FEED_OUTCOMES_TABLE, outcomes, part)
        )[FEED_OUTCOMES_TABLE]
        publication.write(
            append(
                store.FEED_FILES_TABLE,
                store.with_process_id(
                    feed.count_statuses_by_file(written_outcomes), process_id
                ),
                part,
            )
        )


def insert_assignments(office: BackOffice, lines: DataFrame) -> None:
    """Stage all valid assignment lines, numbering each after its transaction's existing assignments."""
    warehouse = office.warehouse
    table = STAGED_ASSIGNMENTS.name
    is_from_feed = F.col("line_id").isNotNull()
    accepted, rejected = tables.split_valid_and_rejected(
        lines, STAGED_ASSIGNMENTS, tables.ASSIGNMENT_LINE_MAPPING
    )
    stored = tables.build_stored_assignment_rows(office.transactions)
    existing = stored
    rows_to_copy = stored
    deletes = []
    if table in warehouse:
        # Sync the staged copies of stored assignments incrementally, per transaction.
        join_key = ["salestransactionseq"]
        staged_copies = warehouse.read(table).where(~is_from_feed)
        existing = stored.union(warehouse.read(table).where(is_from_feed))
        rows_to_copy = anti_join(stored, staged_copies, join_key)
        deletes = delete_keys(
            warehouse,
            [table],
            anti_join(staged_copies, office.transactions, join_key),
            join_key,
        )
    new_rows = rows_to_copy.union(tables.number_assignments(accepted, existing))
    warehouse.publish(
        *deletes,
        store.get_partitions_by_transaction_key(warehouse, table).appended(new_rows),
        append(REJECTED_ASSIGNMENTS_TABLE, rejected),
        store.record_staged_files(lines, store.STAGE_ASSIGNMENTS_JOB),
    )
