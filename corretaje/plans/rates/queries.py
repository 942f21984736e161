"""Entry points for commission rates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.defaults import AS_OF, RUN_TIME
from corretaje.operators.partitions import get_partitions
from corretaje.plans.rates import coverage, history, pricing, special
from corretaje.plans.rates.coverage import RATE_SHEET
from corretaje.plans.staging.store import RATE_QUARANTINE_TABLE
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import PORTFOLIO, RATE_PLANS
from corretaje.sources.warehouse import replace
from corretaje.sources.workspace import materialize

_UPDATED_COLUMNS = """
    idmodalidad num_poliza num_anualidad num_fianza cod_mediador cod_subclave
    p_especial_emision p_especial_renovacion fecha_fin modif_user modif_date updated
""".split()


def preview_special_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the portfolio's current rates and end dates with those requested by the special-rate lines."""
    office = BackOffice(spark, data_dir)
    return special.side_by_side(
        office.portfolio, special.parse_rate_lines(office.lines)
    )


def apply_special_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the special rates in the inbound files to the portfolio and return all its rows with an `updated` flag.

    Conflicting lines and lines with an incomplete key are not applied and are written to `special_rate_quarantine`.
    Accepted lines and the values they overwrite are recorded so that `revert_portfolio_load` can roll them back.
    """
    office = BackOffice(spark, data_dir, out_dir)
    rate_lines = special.parse_rate_lines(office.lines)
    instructions = materialize(special.build_rate_instructions(rate_lines))
    affected_partitions = get_partitions(office, PORTFOLIO).holding(
        instructions, special.SPECIAL_RATE_KEY
    )
    updated_rows = special.with_special_rates(
        affected_partitions.rows, instructions, run_time
    )
    quarantine = replace(
        RATE_QUARANTINE_TABLE, special.get_rejected_rate_lines(rate_lines, instructions)
    )
    history_changes = history.record_rate_history(
        affected_partitions, rate_lines, instructions, run_time
    )
    return affected_partitions.published_as(
        updated_rows, quarantine, *history_changes, notes={"updated": F.lit(False)}
    ).select(_UPDATED_COLUMNS)


def commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio row's new-business and renewal rates and their source (policy, plan or product)."""
    office = BackOffice(spark, data_dir)
    return pricing.resolve_portfolio_rates(
        office.portfolio, office.rate_plans, office.catalog
    )


def rate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate plan rows for each transaction, to help explain the rate it received."""
    office = BackOffice(spark, data_dir)
    return pricing.find_candidate_plan_rows(office.transactions, office.rate_plans)


def audit_applied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commission's applied and expected rates to find overpayments and underpayments."""
    office = BackOffice(spark, data_dir)
    return pricing.compare_applied_to_expected_rates(
        office.credits,
        office.transactions,
        office.agents,
        office.portfolio,
        office.rate_plans,
        office.catalog,
    )


def clone_rate_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Copy the principal's commission plan to each sub-key that has none, and return the full updated plan table."""
    office = BackOffice(spark, data_dir, out_dir)
    copies = coverage.copy_plans_to_subkeys(office.rate_plans, office.agents, run_time)
    office.warehouse.publish(*office.extend(RATE_PLANS, copies))
    return office.rate_plans


def copy_rate_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    source: str,
    target: str,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Copy the plan rows that the `target` position is missing from the `source` position, and return the new rows."""
    office = BackOffice(spark, data_dir, out_dir)
    copies = coverage.copy_missing_plan_rows(
        office.rate_plans, source, target, run_time
    )
    return office.warehouse.publish(*office.extend(RATE_PLANS, copies))[RATE_PLANS.name]


def load_rate_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows: str | DataFrame | list[tuple],
    name: str,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append a commission rate sheet to the plans.

    `rows` is a Parquet path, a DataFrame or a list of tuples with: positionname, idproduct, productname,
    effectivestartdate, effectiveenddate, p_emision, p_renovacion, ramo. The load is idempotent and does not end-date
    existing rows. Returns all plan rows with an `added` flag and, for new rows, the number of overlaps.
    """
    if not isinstance(rows, DataFrame):
        rows = (
            spark.read.parquet(rows)
            if isinstance(rows, str)
            else spark.createDataFrame(rows, RATE_SHEET.ddl)
        )
    office = BackOffice(spark, data_dir, out_dir)
    existing = office.rate_plans
    added = materialize(
        coverage.build_plan_rows_from_sheet(rows, name, existing, run_time)
    )
    office.warehouse.publish(*office.extend(RATE_PLANS, added.drop("n_overlaps")))
    new_rows = added.select(
        *RATE_PLANS.columns, F.lit(True).alias("added"), "n_overlaps"
    )
    return existing.withColumn("added", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )


def agents_without_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    house_broker: str = "0007",
) -> DataFrame:
    """Return domestic agents that have no commission plan for surety business."""
    office = BackOffice(spark, data_dir)
    return coverage.find_agents_without_surety_plan(
        office.agents, office.rate_plans, as_of, house_broker
    )
