"""Portfolio entry points. Each job publishes the updated portfolio and its auxiliary tables in one step.

The first job on an output directory partitions the portfolio by policy. Later jobs rewrite only affected partitions.
"""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.defaults import AS_OF, RUN_TIME
from corretaje.functions.dates import Months, timestamp_literal
from corretaje.functions.text import like
from corretaje.operators.edits import table_checksum, update_where
from corretaje.operators.joins import attach, semi_join, anti_join
from corretaje.operators.maintenance import back_up_tables, filter_new_rows
from corretaje.operators.partitions import get_partitions
from corretaje.plans.operations.loads import purge_request_key
from corretaje.plans.portfolio import checks, loading, repairs, transfers
from corretaje.plans.portfolio.repairs import POLICY_YEAR_KEY
from corretaje.plans.portfolio.withdrawing import plan_portfolio_rollback
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import PORTFOLIO
from corretaje.sources.warehouse import TableChange, append, replace, get_run_part_name
from corretaje.sources.workspace import materialize

HAND_FIXED_TABLE = "portfolio_hand_fixed"
REPROCESS_QUEUE_TABLE = "receipts_to_reprocess"
REVIEW_TABLE = "receipts_for_review"
WITHOUT_MOVEMENT_TABLE = "requests_without_movement"
DATE_REPAIRS_TABLE = "portfolio_date_repairs"
REPAIR_OUTCOMES_TABLE = "repair_outcomes"
REPAIR_INSERTS_TABLE = "portfolio_repair_inserts"
FEED_LOADS_TABLE = "portfolio_feed_loads"
APPLIED_FIXES_TABLE = "portfolio_applied_fixes"
REVERTED_ROWS_TABLE = "portfolio_reverted_rows"

_ROW_KEY = ["num_poliza", "num_anualidad", "num_fianza", "cod_mediador", "cod_subclave"]
_INSERTED_ROW_KEY = [*_ROW_KEY, "fecha_efecto"]
_AUDIT_COLUMNS = ["modif_user", "modif_date"]


def _append_feed_rows(office: BackOffice, line: str, run_time: datetime) -> DataFrame:
    """Append a line's feed rows once per run, logging the load in a separate table that survives portfolio rewrites."""
    rows = loading.build_portfolio_rows(
        office.movements, office.catalog, line, run_time
    )
    run_part = f"{line}-{get_run_part_name(run_time)}"
    if office.warehouse.has_part(FEED_LOADS_TABLE, run_part):
        return rows
    load_record = (
        office.spark.range(1, numPartitions=1)
        .select(F.lit(line), timestamp_literal(run_time))
        .toDF("ramo", "run_time")
    )
    append_changes = get_partitions(office, PORTFOLIO).extended(
        rows, PORTFOLIO.required
    )
    return office.warehouse.publish(
        *append_changes, append(FEED_LOADS_TABLE, load_record, run_part)
    )[PORTFOLIO.name]


def portfolio_from_credit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append and return a portfolio row for each credit movement, with padded agent codes, country and product."""
    return _append_feed_rows(
        BackOffice(spark, data_dir, out_dir), codes.CREDIT_LINE, run_time
    )


def portfolio_from_surety(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append and return a portfolio row for each surety movement, with the agent split into code and sub-key."""
    return _append_feed_rows(
        BackOffice(spark, data_dir, out_dir), codes.SURETY_LINE, run_time
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized cover, country and position keys that each policy movement would have in the portfolio."""
    return loading.extract_movement_keys(BackOffice(spark, data_dir).movements)


def _reload_portfolio(office: BackOffice, line: str, run_time: datetime) -> DataFrame:
    warehouse = office.warehouse
    run_part = f"{line}-{get_run_part_name(run_time)}"
    back_up_tables(warehouse, {PORTFOLIO.name: office.portfolio}, run_time.date())
    fixes = warehouse.publish(
        append(
            HAND_FIXED_TABLE,
            loading.find_manual_fixes(office.portfolio, line),
            run_part,
        )
    )[HAND_FIXED_TABLE]
    rows = loading.reload_line(
        office.portfolio, fixes, office.movements, office.catalog, line, run_time
    )
    published = warehouse.publish(
        get_partitions(office, PORTFOLIO).laid_out(rows, notes=["origen"])
    )[PORTFOLIO.name]
    return published.select("origen", *loading.IDENTIFYING_COLUMNS, "modif_user")


def reload_credit_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the credit line from its feed, preserving surety rows and manually corrected policies.

    Backs up the portfolio and saves the manual corrections first. Returns the new portfolio with an `origen` column.
    """
    return _reload_portfolio(
        BackOffice(spark, data_dir, out_dir), codes.CREDIT_LINE, run_time
    )


def reload_surety_portfolio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the surety line from its feed, preserving credit rows and manually corrected policies.

    Backs up the portfolio and saves the manual corrections first. Returns the new portfolio with an `origen` column.
    """
    return _reload_portfolio(
        BackOffice(spark, data_dir, out_dir), codes.SURETY_LINE, run_time
    )


def apply_portfolio_fixes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fixes: str | DataFrame,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Replace entire credit policies with the rows of `fixes`, a DataFrame or Parquet path with the portfolio schema.

    All rows of a credit policy referenced by any fix row are deleted, and every fix row is appended unchanged, so
    surety fixes do not replace existing rows. The portfolio is backed up first. Idempotent for the same fixes and
    run time. Returns the old and new rows, with KEEP, DELETE or INSERT in `accion`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    fixes = materialize(
        PORTFOLIO.conform(
            spark.read.parquet(fixes) if isinstance(fixes, str) else fixes
        )
    )
    warehouse = office.warehouse
    run_part = f"{get_run_part_name(run_time)}-{table_checksum(fixes)}"

    def with_action(rows: DataFrame, action: str) -> DataFrame:
        return rows.select(F.lit(action).alias("accion"), *PORTFOLIO.columns)

    if not warehouse.has_part(APPLIED_FIXES_TABLE, run_part):
        back_up_tables(warehouse, {PORTFOLIO.name: office.portfolio}, run_time.date())
        partitions = get_partitions(office, PORTFOLIO)
        policies = loading.get_fixed_policies(fixes, codes.CREDIT_LINE)
        delete_change, deleted = partitions.taken_out(policies, policies.columns)
        warehouse.publish(
            delete_change,
            partitions.appended(fixes),
            append(
                APPLIED_FIXES_TABLE,
                with_action(deleted, "DELETE").union(with_action(fixes, "INSERT")),
                run_part,
            ),
        )
    output_columns = [
        "accion",
        "ramo",
        *_ROW_KEY,
        "p_intermediacion",
        "fecha_efecto",
        "activo",
        *_AUDIT_COLUMNS,
        "modif_source",
    ]
    unchanged = (
        with_action(office.portfolio, "KEEP")
        .select(output_columns)
        .exceptAll(with_action(fixes, "KEEP").select(output_columns))
    )
    return unchanged.union(
        warehouse.read(APPLIED_FIXES_TABLE, [run_part]).select(output_columns)
    )


def revert_portfolio_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patterns: Sequence[str] = ("%202311%",),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Back up the portfolio, then roll back the changes made by files whose name matches a LIKE pattern.

    Rows loaded from those files are deleted, even if manually corrected since (DELETE). An agent left without a row
    for a policy year or bond gets one from the latest movement in another file (INSERT); as after a reload, it has no
    special rate until special rates are reapplied. Rows with a special rate from those files have their rates and end
    date recomputed without it (RERATE). The feeds are not modified; use `purge_batch` to clear them too. Returns the
    rows changed by these patterns, with the action in `accion`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    request_key = purge_request_key(patterns)
    back_up_tables(
        office.warehouse, {PORTFOLIO.name: office.portfolio}, run_time.date()
    )
    changes, rows = plan_portfolio_rollback(office, patterns, run_time)
    output_columns = [
        "accion",
        *loading.IDENTIFYING_COLUMNS,
        "p_especial_emision",
        "p_especial_renovacion",
        "fecha_fin",
    ]
    office.warehouse.publish(
        *changes,
        append(
            REVERTED_ROWS_TABLE,
            rows.select(*output_columns, "modif_user", request_key.alias("request")),
        ),
    )
    return (
        office.warehouse.read(REVERTED_ROWS_TABLE)
        .where(F.col("request") == request_key)
        .drop("request")
    )


def portfolio_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit rows with no matching feed movement, which a reload would change or drop."""
    office = BackOffice(spark, data_dir)
    return loading.find_rows_without_movement(office.portfolio, office.movements)


def fix_zero_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "%202311%INI%",
) -> DataFrame:
    """Set zero agent shares to 100% in rows whose load file matches the LIKE pattern `source`. Returns all rows."""
    office = BackOffice(spark, data_dir, out_dir)
    has_zero_share = like("modif_source", source) & (F.col("p_intermediacion") == 0)
    updates = {"p_intermediacion": F.lit(100), "modif_user": F.lit(codes.MANUAL_USER)}
    affected_partitions = get_partitions(office, PORTFOLIO).where(has_zero_share)
    rows = update_where(
        affected_partitions.rows, has_zero_share, updates, flag="updated"
    )
    published = affected_partitions.published_as(rows, notes={"updated": F.lit(False)})
    return published.select(
        *_ROW_KEY, "p_intermediacion", *_AUDIT_COLUMNS, "modif_source", "updated"
    )


def correct_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: int,
    year: int | None = None,
    active: bool | None = None,
    share: Decimal | None = None,
    term_start: date | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Manually correct the active flag, agent share or term start date of a policy or a single policy year.

    The rows are marked as manually corrected so that a reload preserves them. Returns the updated rows.
    """
    office = BackOffice(spark, data_dir, out_dir)
    requested_values = {
        "activo": active,
        "p_intermediacion": share,
        "fecha_inicio": term_start,
    }
    updates = {
        name: F.lit(value)
        for name, value in requested_values.items()
        if value is not None
    }
    if not updates:
        raise ValueError("Give at least one of active, share and term_start")
    condition = F.col("num_poliza") == policy
    if year is not None:
        condition &= F.col("num_anualidad") == year
    affected_partitions = (
        get_partitions(office, PORTFOLIO)
        .near(spark.range(policy, policy + 1).toDF("num_poliza"))
        .where(condition)
    )
    rows = update_where(
        affected_partitions.rows,
        condition,
        {**updates, **loading.audit_columns(codes.MANUAL_USER, run_time)},
    )
    return office.warehouse.publish(affected_partitions.replaced_by(rows))[
        PORTFOLIO.name
    ].where(condition)


def diagnose_receipts(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the cause of each unmatched receipt: missing row, date mismatch, cancellation or country mismatch."""
    office = BackOffice(spark, data_dir)
    return repairs.diagnose_unmatched_receipts(
        office.receipts, office.portfolio, months
    )


def _get_repair_requests(office: BackOffice, *actions: str) -> DataFrame:
    return materialize(
        repairs.filter_by_action(
            repairs.build_repair_requests(office.receipts, office.portfolio), *actions
        )
    )


def _enqueue_receipts(office: BackOffice, requests: DataFrame) -> TableChange:
    return append(
        REPROCESS_QUEUE_TABLE,
        filter_new_rows(
            requests, office.warehouse, [REPROCESS_QUEUE_TABLE], {"id": "id"}
        ),
    )


def _exclude_already_inserted(office: BackOffice, rows: DataFrame) -> DataFrame:
    """Exclude rows that were inserted by an earlier repair and are still active."""
    if REPAIR_INSERTS_TABLE not in office.warehouse:
        return rows
    active_keys = office.portfolio.where(F.col("activo") == 1).select(_INSERTED_ROW_KEY)
    already_inserted = active_keys.intersect(
        office.warehouse.read(REPAIR_INSERTS_TABLE)
    )
    return materialize(
        attach(rows, already_inserted, _INSERTED_ROW_KEY, "left_anti", nulls_equal=True)
    )


def repair_missing_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert the missing policy years referenced by unmatched receipts, using the credit feed.

    Returns the new rows with their receipt IDs and queues those receipts for reprocessing. Requests with no matching
    movement are written to `requests_without_movement`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    requests = _get_repair_requests(office, repairs.INSERT_YEAR)
    inserted = materialize(
        repairs.build_rows_to_insert(
            requests, office.movements, office.catalog, run_time
        )
    )
    queued = semi_join(requests, inserted, POLICY_YEAR_KEY)
    office.warehouse.publish(
        *get_partitions(office, PORTFOLIO).extended(inserted, PORTFOLIO.required),
        append(REPAIR_INSERTS_TABLE, inserted.select(_INSERTED_ROW_KEY)),
        _enqueue_receipts(office, queued),
        replace(WITHOUT_MOVEMENT_TABLE, anti_join(requests, inserted, POLICY_YEAR_KEY)),
    )
    term_columns = [
        "fecha_efecto",
        "fecha_inicio",
        "fecha_fin",
        "cod_mediador",
        "cod_subclave",
        "p_intermediacion",
        "activo",
    ]
    return attach(
        inserted.select(*POLICY_YEAR_KEY, *term_columns, *_AUDIT_COLUMNS),
        repairs.aggregate_receipt_ids(queued),
        POLICY_YEAR_KEY,
    )


def repair_effective_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fix effective date mismatches with receipts by inserting the feed's row and deactivating rows with other dates.

    Returns the changed rows and queues the receipts for reprocessing. Idempotent for the same run time.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    run_part = get_run_part_name(run_time)
    if not warehouse.has_part(DATE_REPAIRS_TABLE, run_part):
        requests = _get_repair_requests(office, repairs.FIX_DATE)
        repair_rows = materialize(
            repairs.build_rows_to_insert(
                requests, office.movements, office.catalog, run_time
            )
        )
        new_rows = _exclude_already_inserted(office, repair_rows)
        affected_partitions = get_partitions(office, PORTFOLIO).holding(
            repair_rows, POLICY_YEAR_KEY
        )
        rows = repairs.deactivate_superseded_rows(
            affected_partitions.rows, repair_rows, run_time
        )
        changed_rows = rows.dropna(subset="accion").unionByName(
            new_rows.withColumn("accion", F.lit("INSERT"))
        )
        warehouse.publish(
            affected_partitions.replaced_by(rows),
            affected_partitions.appended(new_rows),
            append(REPAIR_INSERTS_TABLE, new_rows.select(_INSERTED_ROW_KEY)),
            append(DATE_REPAIRS_TABLE, changed_rows, part=run_part),
            _enqueue_receipts(
                office, semi_join(requests, repair_rows, POLICY_YEAR_KEY)
            ),
        )
    output_columns = [
        "accion",
        *POLICY_YEAR_KEY,
        "fecha_efecto",
        "fecha_fin",
        "cod_mediador",
        "cod_subclave",
        "activo",
        *_AUDIT_COLUMNS,
    ]
    return warehouse.read(DATE_REPAIRS_TABLE, [run_part]).select(output_columns)


def repair_cancelled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Reactivate cancelled policy years that still get receipts and queue the receipts. Returns all portfolio rows."""
    office = BackOffice(spark, data_dir, out_dir)
    requests = _get_repair_requests(office, repairs.REACTIVATE)
    affected_partitions = get_partitions(office, PORTFOLIO).holding(
        requests, POLICY_YEAR_KEY
    )
    rows = repairs.reactivate_policy_years(affected_partitions.rows, requests, run_time)
    published = affected_partitions.published_as(
        rows, _enqueue_receipts(office, requests), notes={"repaired": F.lit(False)}
    )
    return published.select("ramo", *_ROW_KEY, "activo", *_AUDIT_COLUMNS, "repaired")


def apply_all_repairs(office: BackOffice, run_time: datetime) -> DataFrame:
    """Apply the three repairs, once per run time, and return the outcome for each unmatched receipt."""
    warehouse = office.warehouse
    run_part = get_run_part_name(run_time)
    if not warehouse.has_part(REPAIR_OUTCOMES_TABLE, run_part):
        back_up_tables(warehouse, {PORTFOLIO.name: office.portfolio}, run_time.date())
        requests = materialize(
            repairs.build_repair_requests(office.receipts, office.portfolio)
        )
        repair_rows = materialize(
            repairs.build_rows_to_insert(
                requests, office.movements, office.catalog, run_time
            )
        )
        actions = repairs.mark_unfulfilled_as_manual(requests, repair_rows)
        new_rows = _exclude_already_inserted(office, repair_rows)
        repairable = actions.where(F.col("accion") != repairs.MANUAL)
        affected_partitions = get_partitions(office, PORTFOLIO).holding(
            repairable, POLICY_YEAR_KEY
        )
        rows = repairs.deactivate_superseded_rows(
            repairs.reactivate_policy_years(
                affected_partitions.rows, requests, run_time
            ),
            repair_rows,
            run_time,
        )
        with warehouse.publication() as publication:
            rewritten = publication.write(
                affected_partitions.appended(new_rows),
                affected_partitions.replaced_by(rows),
                append(REPAIR_INSERTS_TABLE, new_rows.select(_INSERTED_ROW_KEY)),
                _enqueue_receipts(office, repairable),
                replace(
                    REVIEW_TABLE, repairs.filter_by_action(actions, repairs.MANUAL)
                ),
            )[PORTFOLIO.name]
            publication.write(
                append(
                    REPAIR_OUTCOMES_TABLE,
                    repairs.build_repair_outcomes(
                        actions, rewritten.unionByName(new_rows)
                    ),
                    part=run_part,
                )
            )
    return warehouse.read(REPAIR_OUTCOMES_TABLE, [run_part]).drop("batchname")


def repair_and_requeue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Back up the portfolio, diagnose all unmatched receipts and apply their repairs in a single job.

    Repaired receipts are written to `receipts_to_reprocess` and the rest to `receipts_for_review`. Returns each
    receipt's repair action and whether it resolved the mismatch. Idempotent for the same run time.
    """
    return apply_all_repairs(BackOffice(spark, data_dir, out_dir), run_time)


def policy_trace(
    spark: SparkSession, data_dir: str, *, policies: Sequence[int] | None = None
) -> DataFrame:
    """Return portfolio and feed records to review for `policies`, by default those with unmatched receipts."""
    office = BackOffice(spark, data_dir)
    return checks.trace_policies(
        office.receipts, office.portfolio, office.movements, policies
    )


def unknown_agents(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return agents who have policies in force but cannot be paid because they are missing from the agent table."""
    office = BackOffice(spark, data_dir)
    return checks.find_unknown_agents(office.portfolio, office.agents, as_of)


def orphan_renewals(
    spark: SparkSession, data_dir: str, *, since: date = date(2024, 2, 1)
) -> DataFrame:
    """Return credit and surety renewals that were not loaded because their policy or bond is not in the portfolio."""
    office = BackOffice(spark, data_dir)
    credit, surety = (
        checks.find_orphaned_renewals(office.movements, office.portfolio, line, since)
        for line in (codes.CREDIT_LINE, codes.SURETY_LINE)
    )
    return credit.union(surety)


def duplicate_portfolio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy years and bonds that list an agent more than once, which could cause duplicate payments."""
    return checks.find_duplicate_agents(BackOffice(spark, data_dir).portfolio)


def subkey_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit policy years assigned to both an agent and one of its own sub-keys."""
    return checks.find_conflicting_subkeys(BackOffice(spark, data_dir).portfolio)


def sole_agent_not_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows marked as secondary even though their cover has only one active agent."""
    return checks.find_sole_agents_not_principal(BackOffice(spark, data_dir).portfolio)


def future_mediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit rows where the agent's term starts after the policy year has expired."""
    return checks.find_terms_after_expiry(BackOffice(spark, data_dir).portfolio)


def unclassified_transfers(
    spark: SparkSession, data_dir: str, *, nulls_match_nothing: bool = False
) -> DataFrame:
    """Return finished policy transfers that have not been classified yet."""
    office = BackOffice(spark, data_dir)
    return transfers.find_unclassified_transfers(
        office.movements, office.lines, nulls_match_nothing=nulls_match_nothing
    )


def policy_transfer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transferred policy back to its original policy through any number of transfers, flagging cycles."""
    return transfers.build_transfer_lineage(BackOffice(spark, data_dir).movements)
