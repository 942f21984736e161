"""Entry points for commission reporting. `months` filters a report to the given months; by default it covers all."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.functions.dates import Month, Months
from corretaje.plans.commissions import closing, reports, statistics
from corretaje.plans.commissions.points import compute_rolling_points
from corretaje.sources import schemas
from corretaje.sources.back_office import BackOffice
from corretaje.sources.catalog import get_period_partitions
from corretaje.sources.sheets import write_sheets
from corretaje.sources.warehouse import append, replace_parts

RESULTS_TABLE = "commission_results"
SHEETS_TABLE = "commission_sheets"
CONTROL_SHEET_TABLE = "close_control"

_FROZEN_COLUMNS = """
    periodseq creditseq positionseq salestransactionseq tpo_comision estado_txn_recibo
    imp_total por_comision imp_comision p_intermediacion
""".split()

_UNSAFE_FOLDER_CHARS = "[^A-Za-z0-9]"


def premium_commissions(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the main report: commissions on new business and renewals, with receipt, rate, agent and share."""
    office = BackOffice(spark, data_dir)
    results = reports.premium_results(
        office.credits, office.transactions, office.agents, office.catalog, months
    )
    return results.select(reports.PREMIUM_COLUMNS)


def other_concepts(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    live_currencies: bool = False,
) -> DataFrame:
    """Return agents' non-commission credits: subsidies, agency costs and loan instalments."""
    office = BackOffice(spark, data_dir)
    return reports.other_concept_lines(
        office.credits,
        office.transactions,
        office.agents,
        office.catalog,
        months,
        live_currencies=live_currencies,
    )


def service_income(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Months = None,
    live_currencies: bool = False,
) -> DataFrame:
    """Return commissions on service fees, with their receipt, rate and agent."""
    office = BackOffice(spark, data_dir)
    return reports.service_lines(
        office.credits,
        office.transactions,
        office.agents,
        office.catalog,
        months,
        live_currencies=live_currencies,
    )


def direct_channel(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return premiums sold without an agent, for which no commission is due."""
    return reports.direct_lines(BackOffice(spark, data_dir).transactions, months)


def uncredited_transactions(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return transactions with no matching credit, with the agents who may be missing a commission."""
    office = BackOffice(spark, data_dir)
    return reports.uncredited_lines(
        office.transactions, office.credits, office.agents, months
    )


def credits_per_day(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Count the main report's rows per compensation day, to detect days the calculation missed."""
    office = BackOffice(spark, data_dir)
    return closing.count_results_by_day(
        office.credits, office.transactions, office.agents, office.catalog, months
    )


def loads_per_day(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Count loaded and unmatched receipts per data date, to detect missing input files."""
    return closing.count_loads_by_day(BackOffice(spark, data_dir).receipts, months)


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of loaded receipts and commission results. Days with only one of the two need review."""
    return closing.join_daily_counts(
        loads_per_day(spark, data_dir), credits_per_day(spark, data_dir)
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: Month = Month(2024, 9),
) -> DataFrame:
    """Write a month's workbook (six report tabs and a control sheet of counts and totals) and return the control sheet.

    Each tab is a `close_<report>` table partitioned by month. The month's seven partitions are published together,
    so rerunning the close, including after an interruption, overwrites only that month.
    """
    office = BackOffice(spark, data_dir, out_dir)
    office.check(
        schemas.RECEIPTS,
        schemas.PORTFOLIO,
        schemas.TRANSACTIONS,
        schemas.CREDITS,
        schemas.AGENTS,
        schemas.DOCUMENTS,
        schemas.CATALOG,
    )
    tabs = closing.build_workbook_tabs(office, month)
    with office.warehouse.publication() as publication:
        written = publication.write(
            *(append(f"close_{tab}", df, part=str(month)) for tab, df in tabs.items())
        )
        control_sheet = closing.build_control_sheet(
            office, month, {tab: written[f"close_{tab}"] for tab in tabs}
        )
        return publication.write(
            append(CONTROL_SHEET_TABLE, control_sheet, part=str(month))
        )[CONTROL_SHEET_TABLE]


def freeze_months(office: BackOffice, months: Months) -> None:
    """Snapshot the main report for `months` (all if None), overwriting their existing partitions."""
    catalog = office.catalog
    results = reports.premium_results(
        office.credits, office.transactions, office.agents, catalog, months
    )
    # Rebalancing keeps the file count per period low while still splitting large periods across tasks.
    rebalanced = schemas.assert_not_null(results, ["periodseq", "creditseq"]).hint(
        "rebalance", "periodseq"
    )
    office.warehouse.publish(
        replace_parts(
            RESULTS_TABLE,
            rebalanced,
            F.col("periodseq"),
            get_period_partitions(catalog, months),
        )
    )


def freeze_commission_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: Months = (Month(2024, 7),),
) -> DataFrame:
    """Snapshot the main report to a table partitioned by period, so later source changes do not affect it.

    The first run backfills every period. Each run then overwrites `months` and leaves other periods unchanged.
    Returns the keys and measures of all stored rows.
    """
    office = BackOffice(spark, data_dir, out_dir)
    if RESULTS_TABLE not in office.warehouse and months is not None:
        freeze_months(office, None)
    freeze_months(office, months)
    return office.warehouse.read(RESULTS_TABLE).select(_FROZEN_COLUMNS)


def export_commission_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: Months = None,
) -> DataFrame:
    """Export commissions as text files for spreadsheets, partitioned by period, and return the data as read back.

    Amounts use a decimal comma and dates use ISO format. Each period is written to
    `commission_sheets/period=<name>`, and re-exporting it overwrites its files.
    """
    office = BackOffice(spark, data_dir, out_dir)
    sheet = reports.premium_sheet(
        office.credits, office.transactions, office.agents, office.catalog, months
    )
    partition = F.regexp_replace("periodo", _UNSAFE_FOLDER_CHARS, "_")
    to_overwrite = (
        None
        if months is None
        else [re.sub(_UNSAFE_FOLDER_CHARS, "_", month.period_name) for month in months]
    )
    return write_sheets(
        sheet.hint("rebalance", "periodo"),
        f"{office.warehouse.root}/{SHEETS_TABLE}",
        partition,
        to_overwrite,
    )


def points_6m(
    spark: SparkSession, data_dir: str, *, corrected: bool = False
) -> DataFrame:
    """Return incentive points per position and month over the preceding 6 months."""
    office = BackOffice(spark, data_dir)
    return compute_rolling_points(
        office.credits,
        office.positions,
        office.lines,
        office.catalog,
        6,
        corrected=corrected,
    )


def points_18m(
    spark: SparkSession, data_dir: str, *, corrected: bool = False
) -> DataFrame:
    """Return incentive points per position and month over the preceding 18 months."""
    office = BackOffice(spark, data_dir)
    return compute_rolling_points(
        office.credits,
        office.positions,
        office.lines,
        office.catalog,
        18,
        corrected=corrected,
    )


def agent_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's monthly earnings, with year-to-date total, month-over-month change and rank."""
    office = BackOffice(spark, data_dir)
    return statistics.build_statements(
        statistics.compute_monthly_totals(office.credits, office.catalog)
    )


def commission_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first: Month = Month(2023, 1),
    last: Month = Month(2024, 10),
) -> DataFrame:
    """Fit a linear trend to each agent's monthly commissions and forecast the month after `last`."""
    office = BackOffice(spark, data_dir)
    return statistics.fit_trend_lines(
        statistics.compute_monthly_totals(office.credits, office.catalog), first, last
    )


def commission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of commission amounts per period and type, to spot anomalies before payout."""
    return statistics.estimate_amount_quantiles(BackOffice(spark, data_dir).credits)


def approx_policies_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of policies that earned credits: per agent, per period and overall."""
    return statistics.estimate_policy_counts(BackOffice(spark, data_dir).credits)
