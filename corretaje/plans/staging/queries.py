"""Entry points for staging. Jobs skip lines they have already processed, so reruns do not create duplicates."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.functions.amounts import RATE_TYPE
from corretaje.operators.joins import (
    flag_matches,
    semi_join,
    anti_join,
    filter_to_key_range,
)
from corretaje.operators.maintenance import delete_keys
from corretaje.operators.ordering import add_row_number, page
from corretaje.plans.operations.loads import matches_file_patterns
from corretaje.plans.staging import archiving, feed, ingesting, jobs, resolving, store
from corretaje.plans.staging.archiving import PROCESS_ID_COLUMN
from corretaje.plans.staging.store import (
    ASSIGNMENTS_TABLE,
    CLAIMS_TABLE,
    FEED_OUTCOMES_TABLE,
    FEED_QUARANTINE_TABLE,
    RECEIPT_VERSION_QUARANTINE_TABLE,
    RECEIPT_VERSIONS_TABLE,
    REJECTED_ASSIGNMENTS_TABLE,
    REJECTED_TRANSACTIONS_TABLE,
    STAGED_FILES_TABLE,
    get_history_table_name,
)
from corretaje.plans.staging.tables import (
    STAGE_KEY,
    STAGED_ASSIGNMENTS,
    STAGED_TRANSACTIONS,
)
from corretaje.plans.staging.withdrawing import (
    RollbackScope,
    LoadRollback,
    get_loaded_copies,
    flag_restored,
)
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.feeds import LAYOUTS, read_feed
from corretaje.sources.files import file_fingerprint
from corretaje.sources.schemas import TRANSACTIONS
from corretaje.sources.warehouse import TableChange, Warehouse, append, replace_parts
from corretaje.sources.workspace import materialize

LINE_NUMBERS_TABLE = "line_numbers"
STAGING_LOG_TABLE = "staging_log"

_ARRIVAL_ORDER = ["createdate", "id"]

_STAGED_COLUMNS = """
    stagesalestransactionseq line_id file_name_out file_name_in batchname orderid linenumber sublinenumber eventtypeid
    value unittypeforvalue compensationdate comments
""".split()


def ingest_feed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines into one typed table `feed_<kind>` per kind. Returns each line's validation result.

    Lines that do not match their layout go to `feed_quarantine`. Reloading a file replaces its rows in all these tables.
    """
    office = BackOffice(spark, data_dir, out_dir)
    return ingest_lines(office.lines, office.warehouse.root)


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest an arbitrary DataFrame of raw lines. See `ingest_feed_files`."""
    warehouse = Warehouse(lines.sparkSession, out_dir)
    # Partition by destination so that each of the nine writes reads only its own lines.
    validated_lines = materialize(
        ingesting.validate_line_layouts(lines), partition_by="destination"
    )
    outputs = {
        table: ingesting.parse_accepted_lines(validated_lines, kind)
        for kind, table in store.FEED_TABLES.items()
    }
    outputs[FEED_QUARANTINE_TABLE] = ingesting.get_quarantined_lines(validated_lines)
    deletes = delete_keys(warehouse, outputs, validated_lines, ["batchname"])
    warehouse.publish(
        *deletes, *(append(table, rows) for table, rows in outputs.items())
    )
    return validated_lines.select(ingesting.VALIDATION_RESULT_COLUMNS)


def number_batches(
    spark: SparkSession, data_dir: str, *, size: int = 1000
) -> DataFrame:
    """Number all inbound lines in arrival order and assign them to the batches that `fetch_batch` returns."""
    numbered = add_row_number(
        BackOffice(spark, data_dir).lines.select("id", "createdate"),
        _ARRIVAL_ORDER,
        "row_num",
    )
    batch_id = F.expr(f"(row_num - 1) div {size:d} + 1")
    position_in_batch = (F.col("row_num") - 1) % size + 1
    return numbered.withColumns(
        {"batch_id": batch_id, "place_in_batch": position_in_batch.cast("int")}
    )


def fetch_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: int = 1,
    size: int = 1000,
) -> DataFrame:
    """Return one page of inbound lines, in arrival order.

    Row numbers are cached in `line_numbers`, so later pages avoid a global sort until the source files change.
    """
    office = BackOffice(spark, data_dir, out_dir)
    lines, warehouse = office.lines, office.warehouse
    part_name = f"files-{lines.select(file_fingerprint().alias('stamp')).distinct().agg(F.bit_xor('stamp')).first()[0]}"
    if not warehouse.has_part(LINE_NUMBERS_TABLE, part_name):
        # Number only the two sort columns; the raw text is joined back for the requested page alone.
        numbered = add_row_number(
            lines.select(_ARRIVAL_ORDER), _ARRIVAL_ORDER, "row_num"
        ).select("id", "row_num")
        warehouse.publish(
            replace_parts(LINE_NUMBERS_TABLE, numbered, F.lit(part_name), None)
        )
    page_keys = page(warehouse.read(LINE_NUMBERS_TABLE), "row_num", batch_id, size)
    return (
        filter_to_key_range(lines, page_keys, "id")
        .join(page_keys, "id")
        .orderBy("row_num")
    )


def resolve_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction line's product by line of business and three attributes, as of the line's date."""
    office = BackOffice(spark, data_dir)
    return resolving.resolve_request_products(
        read_feed(office.lines, "TXN"), office.catalog
    )


def resolve_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction line's period, business unit and currency keys, with a status for failed lookups."""
    office = BackOffice(spark, data_dir)
    return resolving.resolve_request_dimensions(
        read_feed(office.lines, "TXN"), office.catalog
    )


def load_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each transaction file by whether loading was enabled when they arrived."""
    office = BackOffice(spark, data_dir)
    flagged_lines = resolving.with_load_switch(
        filter_by_kind(office.lines, "TXN"), office.catalog
    )
    return flagged_lines.groupBy("batchname", "switched_on").agg(
        F.count("*").alias("n_lines")
    )


def transaction_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transaction line whose key is already stored, meaning that staging it would replace a row."""
    office = BackOffice(spark, data_dir)
    keys = read_feed(office.lines, "TXN").select("id", *TRANSACTION_KEY)
    return flag_matches(keys, office.transactions, TRANSACTION_KEY, "is_stored")


def stage_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the transaction lines into `staged_transactions` and return the table.

    New surrogate keys start above all existing ones. A line that lacks a required value or exceeds a declared length
    goes to `rejected_transaction_lines`. Lines already processed by `stage_feed` are skipped.
    """
    office = BackOffice(spark, data_dir, out_dir)
    jobs.insert_transactions(office, jobs.unstaged_transaction_lines(office))
    return office.warehouse.read(STAGED_TRANSACTIONS.name).select(_STAGED_COLUMNS)


def load_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    process_id: int = 9003,
) -> DataFrame:
    """Upsert the transaction lines into staging in order, each replacing the live version of its key.

    Validation and key allocation are the same as in `stage_transactions`. Replaced transactions, stored or staged, move
    to history with their assignments. Returns every version, with its location and the line that replaced it.
    """
    office = BackOffice(spark, data_dir, out_dir)
    jobs.replace_transactions(
        office, jobs.unstaged_transaction_lines(office), process_id
    )
    return get_loaded_copies(office)


def stage_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the assignment lines to their transactions' assignments in `staged_assignments`. Returns the added rows.

    A line that lacks a required value or exceeds a declared length goes to `rejected_assignment_lines`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    jobs.insert_assignments(office, jobs.unstaged_assignment_lines(office))
    share = F.col("genericnumber1").cast(RATE_TYPE).alias("cuota")
    feed_assignments = office.warehouse.read(STAGED_ASSIGNMENTS.name).where(
        F.col("line_id").isNotNull()
    )
    return feed_assignments.select(
        "line_id", "batchname", *TRANSACTION_KEY, "setnumber", "positionname", share
    )


def _append_staging_log(
    spark: SparkSession, action: str, counts: Mapping[str, int]
) -> TableChange:
    rows = F.explode(
        F.from_json(F.lit(json.dumps(counts)), "map<string,bigint>")
    ).alias("table_name", "n_rows")
    return append(
        STAGING_LOG_TABLE,
        spark.range(1, numPartitions=1).select(F.lit(action).alias("accion"), rows),
    )


def _roll_back_files(
    office: BackOffice, patterns: Sequence[str], scope: RollbackScope
) -> DataFrame:
    rollback = LoadRollback(office, patterns, scope)
    log_change = _append_staging_log(office.spark, "DELETE", rollback.deleted)
    return office.warehouse.publish(*rollback.changes, log_change)[STAGING_LOG_TABLE]


def purge_staging(
    spark: SparkSession, data_dir: str, out_dir: str, *, patterns: Sequence[str]
) -> DataFrame:
    """Delete the rows of files matching a LIKE pattern from all staging, reject and not-validated tables.

    The rows they replaced are restored, and the raw lines are kept so they can be restaged. Returns the deleted row
    count per table, which is also recorded in `staging_log`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    return _roll_back_files(office, patterns, RollbackScope.STAGING)


def revert_load(
    spark: SparkSession, data_dir: str, out_dir: str, *, patterns: Sequence[str]
) -> DataFrame:
    """Atomically roll back the loads of files matching a LIKE pattern in the live, history, staging and reject tables.

    The transactions and receipt versions they replaced are restored, with their assignments, unless another file has
    supplied a line for the same key. The raw lines are kept for correction and reloading; `purge_batch` deletes those
    too. Returns every remaining version, with its location, the line that replaced it and whether it was `restored`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    _roll_back_files(office, patterns, RollbackScope.LOADED_TABLES)
    versions = flag_restored(get_loaded_copies(office), office, patterns)
    return versions.select(
        "kind", "id", "batchname", "place", "replaced_by", "restored", "n_assignments"
    )


def _restage_with_original_jobs(office: BackOffice, process_id: int) -> None:
    """Restage each recorded file's unstaged lines with its original job, or the strictest one if there were several."""
    staged_files = office.warehouse.read(STAGED_FILES_TABLE)
    used_jobs = {job for (job,) in staged_files.select("job").distinct().collect()}
    for job, get_unstaged_lines, stage_lines in [
        (
            store.STAGE_FEED_JOB,
            jobs.unstaged_transaction_lines,
            partial(jobs.feed_transactions, process_id=process_id),
        ),
        (
            store.LOAD_TRANSACTIONS_JOB,
            jobs.unstaged_transaction_lines,
            partial(jobs.replace_transactions, process_id=process_id),
        ),
        (
            store.STAGE_TRANSACTIONS_JOB,
            jobs.unstaged_transaction_lines,
            jobs.insert_transactions,
        ),
        (
            store.STAGE_ASSIGNMENTS_JOB,
            jobs.unstaged_assignment_lines,
            jobs.insert_assignments,
        ),
    ]:
        if job in used_jobs:
            stage_lines(
                office,
                semi_join(
                    get_unstaged_lines(office),
                    staged_files.where(F.col("job") == job),
                    {"file_name": "batchname"},
                ),
            )


def restage_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    patterns: Sequence[str],
    process_id: int = 9004,
) -> DataFrame:
    """Roll back a bad load as `purge_staging` does and restage its files. Returns every staged or rejected line.

    Each file is reprocessed by its original job, with the same validation. Keys and set numbers freed by the purge can
    be reused; other lines keep theirs. The files' deleted and inserted row counts per table go to `staging_log`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    if STAGED_FILES_TABLE not in warehouse:
        raise LookupError(f"Nothing has been staged in {out_dir}")
    _roll_back_files(office, patterns, RollbackScope.STAGING)
    _restage_with_original_jobs(office, process_id)

    null_col = F.lit(None)
    table_specs = {
        STAGED_TRANSACTIONS.name: ("TXN", "STAGED", F.col(STAGE_KEY), null_col),
        STAGED_ASSIGNMENTS.name: ("ASIG", "STAGED", null_col, F.col("setnumber")),
        REJECTED_TRANSACTIONS_TABLE: ("TXN", "REJECTED", null_col, null_col),
        REJECTED_ASSIGNMENTS_TABLE: ("ASIG", "REJECTED", null_col, null_col),
    }
    line_dfs, inserted_counts = [], {}
    for table, (kind, status, *sequence_cols) in table_specs.items():
        if table not in warehouse:
            continue
        rows = warehouse.read(table)
        inserted_counts[table] = rows.where(matches_file_patterns(patterns)).count()
        if table == STAGED_ASSIGNMENTS.name:
            # Exclude copies of stored assignments and assignments generated from transaction lines.
            rows = rows.where(F.col("line_id").isNotNull() & F.col(STAGE_KEY).isNull())
        line_dfs.append(
            rows.select(
                "line_id",
                F.lit(kind),
                "batchname",
                F.lit(status),
                matches_file_patterns(patterns),
                *sequence_cols,
            )
        )
    warehouse.publish(_append_staging_log(spark, "INSERT", inserted_counts))
    return reduce(DataFrame.union, line_dfs).toDF(
        "id", "tipo", "batchname", "status", "reloaded", "stageseq", "setnumber"
    )


def archive_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    process_id: int = 9001,
) -> DataFrame:
    """Move stored transactions that the feed resends, and their assignments, to the history tables.

    The first run partitions the live tables by month and key hash; later runs rewrite only partitions with a resent
    key. The four tables are updated atomically, so a retry has nothing left to move. Returns the keys of all their rows.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    lines = read_feed(office.lines, "TXN").select("id", "batchname", *TRANSACTION_KEY)
    incoming = unclaimed = materialize(lines.dropna(subset=TRANSACTION_KEY))
    if CLAIMS_TABLE in warehouse:
        claimed = warehouse.read(CLAIMS_TABLE).where(
            F.col("job") == store.ARCHIVE_TRANSACTIONS_JOB
        )
        unclaimed = anti_join(
            incoming, claimed, {"line_id": "id", "batchname": "batchname"}
        )
    archive_changes = store.archive_keys(
        store.get_live_tables(office), incoming, process_id
    )
    warehouse.publish(
        *archive_changes,
        store.claim_keys(unclaimed, store.ARCHIVE_TRANSACTIONS_JOB, process_id),
    )

    table_dfs = [
        warehouse.read(name).withColumns(
            {"kind": F.lit(kind), "place": F.lit(location)}
        )
        for kind, table in [
            ("TRANSACTION", TRANSACTIONS.name),
            ("ASSIGNMENT", ASSIGNMENTS_TABLE),
        ]
        for location, name in [("LIVE", table), ("HIST", get_history_table_name(table))]
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    key_columns = ["salestransactionseq", *TRANSACTION_KEY, "setnumber", "positionname"]
    return combined.select("kind", "place", *key_columns, PROCESS_ID_COLUMN)


def stage_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    process_id: int = 9002,
) -> DataFrame:
    """Stage the transaction feed end to end and return the outcome of each line.

    A valid line arrives while loading is enabled, is complete, and matches exactly one product and one position. The
    latest valid line per key is staged with one assignment, and the versions it replaces move to history. Invalid lines
    go to `rejected_transaction_lines` and per-file counts to `feed_files`. All output is published atomically, once per
    process id; a later process picks up new lines and retries those skipped because loading was disabled.
    """
    office = BackOffice(spark, data_dir, out_dir)
    part_name = f"process-{process_id}"
    if not office.warehouse.has_part(FEED_OUTCOMES_TABLE, part_name):
        jobs.feed_transactions(
            office,
            jobs.unstaged_transaction_lines(office, feed.OFF),
            process_id,
            part_name,
        )
    return office.warehouse.read(FEED_OUTCOMES_TABLE, [part_name]).drop(
        "batchname", "superseded_in"
    )


def archive_receipt_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest record for each receipt version key live and move superseded records to history.

    A history row's process id is the id of the line that replaced it. Only keys with new lines are processed. Lines with
    an incomplete key go to `receipt_version_quarantine`. Returns the live and history rows, distinguished by `place`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    live_table = RECEIPT_VERSIONS_TABLE
    history_table = get_history_table_name(RECEIPT_VERSIONS_TABLE)
    lines = jobs.get_unprocessed_lines(
        office, "RECIBOS", live_table, history_table, RECEIPT_VERSION_QUARANTINE_TABLE
    )
    versions, rejected = archiving.receipt_versions(lines)
    changes, _ = store.rebuild_version_chains(warehouse, versions, is_gone=F.lit(False))
    warehouse.publish(*changes, append(RECEIPT_VERSION_QUARANTINE_TABLE, rejected))
    all_versions = warehouse.read(history_table).unionByName(
        warehouse.read(live_table), allowMissingColumns=True
    )
    location = (
        F.when(F.isnull(PROCESS_ID_COLUMN), "LIVE").otherwise("HIST").alias("place")
    )
    return all_versions.select(
        PROCESS_ID_COLUMN, "line_id", location, *LAYOUTS["RECIBOS"]
    )
