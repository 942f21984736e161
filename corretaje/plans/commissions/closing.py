"""The month-end workbook and its control totals and reconciliation counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.amounts import total
from corretaje.functions.dates import Month, Months, in_months
from corretaje.functions.keys import is_commission
from corretaje.operators.joins import attach
from corretaje.plans.commissions import reports
from corretaje.plans.portfolio.repairs import diagnose_unmatched_receipts
from corretaje.plans.settlement.reports import (
    flag_backed_payments,
    trace_payments_to_deposits,
)
from corretaje.sources.back_office import BackOffice
from corretaje.sources.catalog import get_currencies, filter_by_months, get_periods


def build_workbook_tabs(office: BackOffice, month: Month) -> dict[str, DataFrame]:
    """Build the six reports for one month, keyed by tab name."""
    months = [month]
    credits = office.credits
    transactions = office.transactions
    agents = office.agents
    catalog = office.catalog
    results = reports.premium_results(credits, transactions, agents, catalog, months)
    return {
        "diagnose_receipts": diagnose_unmatched_receipts(
            office.receipts, office.portfolio, months
        ),
        "direct_channel": reports.direct_lines(transactions, months),
        "premium_commissions": results.select(reports.PREMIUM_COLUMNS),
        "uncredited_transactions": reports.uncredited_lines(
            transactions, credits, agents, months
        ),
        "other_concepts": reports.other_concept_lines(
            credits, transactions, agents, catalog, months
        ),
        "provisional_settlement": trace_payments_to_deposits(
            office.documents, agents, catalog, months
        ),
    }


def build_control_sheet(
    office: BackOffice, month: Month, tabs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the source row count and total amount for each written tab, ignoring duplicates from join fan-out."""

    def deduplicate_amounts(tab: str, key_col: str, amount_col: str) -> DataFrame:
        return tabs[tab].select(key_col, amount_col).distinct().select(amount_col)

    # Count payments at the source: their tab cannot distinguish a duplicate payment from one with two deposits.
    payments = flag_backed_payments(office.documents, office.catalog, [month]).where(
        "is_backed"
    )
    amounts_by_tab = {
        "diagnose_receipts": tabs["diagnose_receipts"].select("importe_mvto_riesgo"),
        "direct_channel": tabs["direct_channel"].select("imp_total"),
        "premium_commissions": deduplicate_amounts(
            "premium_commissions", "creditseq", "imp_comision"
        ),
        "uncredited_transactions": deduplicate_amounts(
            "uncredited_transactions", "salestransactionseq", "imp_total"
        ),
        "other_concepts": deduplicate_amounts("other_concepts", "creditseq", "valor"),
        "provisional_settlement": payments.select("importe"),
    }
    summaries = [
        df.toDF("amount").agg(
            F.lit(tab).alias("tab"),
            F.count("*").alias("n_items"),
            total("amount").alias("total"),
        )
        for tab, df in amounts_by_tab.items()
    ]
    return reduce(DataFrame.union, summaries)


def count_loads_by_day(receipts: DataFrame, months: Months = None) -> DataFrame:
    loaded = receipts.where(in_months("fecha_datos", months))
    return loaded.groupBy(F.col("fecha_datos").alias("dia")).agg(
        F.count("*").alias("n_loaded"),
        F.count_if(F.col("estadoreg") == codes.UNMATCHED).alias("n_no_cartera"),
    )


def _count_by_key(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(F.count("*").alias(count_col))


def count_results_by_day(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months = None,
) -> DataFrame:
    """Count the main report's rows per compensation day without building it, by multiplying join cardinalities.

    A credit appears once per matching agent row, represented below by a null `shown_for`. Each duplicate position
    name in its transaction's assignments adds one more row per matching agent row with that name.
    """
    position_names = F.col("assignments.positionname")
    duplicate_names = F.filter(
        position_names,
        lambda name, index: F.array_position(position_names, name) <= index,
    )
    sales = transactions.select(
        "salestransactionseq",
        F.to_date("compensationdate").alias("dia"),
        duplicate_names.alias("repeated"),
    )
    name_join_key = F.explode(
        F.array_distinct(F.array(F.lit(None), "positionname"))
    ).alias("shown_for")
    agent_counts = (
        agents.select("positionseq", name_join_key)
        .groupBy("positionseq", "shown_for")
        .count()
    )

    df = filter_by_months(credits, catalog, months).where(is_commission())
    df = attach(
        df,
        _count_by_key(get_periods(catalog, months), "periodseq", "n_periods"),
        ["periodseq"],
        "inner",
    )
    df = attach(
        df,
        _count_by_key(get_currencies(catalog), "unittypeforvalue", "n_currencies"),
        ["unittypeforvalue"],
    )
    df = df.join(sales, "salestransactionseq", "left")
    df = df.withColumn(
        "shown_for", F.explode(F.array_append(F.coalesce("repeated", F.array()), None))
    )
    df = attach(df, agent_counts, ["positionseq", "shown_for"], nulls_equal=True)

    # A credit with no matching agent or currency still appears once.
    n_agents = F.coalesce("count", F.col("shown_for").isNull().cast("int"))
    n_results = F.col("n_periods") * F.coalesce("n_currencies", F.lit(1)) * n_agents
    return df.groupBy("dia").agg(F.sum(n_results).alias("n_results"))


def join_daily_counts(load_counts: DataFrame, result_counts: DataFrame) -> DataFrame:
    """Combine the daily load and result counts. Rows with a null date are grouped together."""
    combined = load_counts.unionByName(result_counts, allowMissingColumns=True).fillna(
        0
    )
    return combined.groupBy("dia").agg(
        *(F.sum(name).alias(name) for name in ("n_loaded", "n_no_cartera", "n_results"))
    )
