"""Reports and reconciliations over payments, settlement items and invoices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions import is_true, map_codes
from corretaje.functions.amounts import MONEY_TOTAL_TYPE, total
from corretaje.functions.dates import Months, timestamp_literal
from corretaje.functions.text import full_name
from corretaje.operators.joins import attach, flag_matches, semi_join, replicate_rows
from corretaje.plans.commissions.statistics import filter_commissions
from corretaje.sources.back_office import filter_by_kind
from corretaje.sources.catalog import (
    get_currencies,
    get_live_entries,
    filter_by_months,
    get_periods,
)

# The deposit that holds manual adjustments, and the earning code for amounts that are not paid out.
MANUAL_ADJUSTMENTS = "D_SP_Ajustes_Manuales"
NOT_PAID = "SIN_PAGO"

# Deposits with this flag are paid by the company in this country, regardless of the agent's country.
FOREIGN_FLAG = "F"
FOREIGN_PAYER_COUNTRY = 28

# All agents in Portugal share one payment route. Payment terms are a prefix followed by the route.
PORTUGAL_ROUTE = "V"
TERMS_PREFIX = "000"

UNKNOWN_AGENT = "UNKNOWN"

HEADER_KIND_BY_LINE_KIND = {
    codes.ITEM_LINE: codes.ITEM,
    codes.INVOICE_LINE: codes.INVOICE,
}

ITEM_COLUMNS = "iddoc periodo concepto importe moneda estado mediador nombre num_identificacion pais sociedad".split()

# Item line columns that describe the receipt being settled.
LINE_DETAIL_COLUMNS = [
    "cod_operacion",
    "cod_aval",
    "num_recibo",
    "linenumber",
    "productid",
    "eventtypeid",
]


def _get_payments(
    documents: DataFrame, catalog: DataFrame, months: Months
) -> DataFrame:
    columns = [
        "iddoc",
        "periodseq",
        "positionseq",
        "unittypeforvalue",
        "concepto",
        "importe",
        "createdate",
    ]
    return filter_by_months(
        filter_by_kind(documents, codes.PAYMENT), catalog, months
    ).select(columns)


def _get_regular_deposits(documents: DataFrame) -> DataFrame:
    regular_deposits = filter_by_kind(documents, codes.DEPOSIT).where(
        F.col("concepto") != MANUAL_ADJUSTMENTS
    )
    return regular_deposits.select(
        "iddoc", is_true(F.col("genericattribute1") == FOREIGN_FLAG).alias("is_foreign")
    )


def flag_backed_payments(
    documents: DataFrame, catalog: DataFrame, months: Months = None
) -> DataFrame:
    """Return each payment with `is_backed`, true if it has a deposit other than a manual adjustment."""
    return flag_matches(
        _get_payments(documents, catalog, months),
        _get_regular_deposits(documents),
        ["iddoc"],
        "is_backed",
    )


def trace_payments_to_deposits(
    documents: DataFrame, agents: DataFrame, catalog: DataFrame, months: Months = None
) -> DataFrame:
    """Return one row per payment and regular deposit. Each row repeats the full amount, so it must not be summed.

    Deposits are aggregated to counts before the joins and expanded afterwards, to avoid skew on payments with many.
    """
    payees = agents.select(
        "positionseq",
        F.col("positionname").alias("mediador"),
        full_name("nombre", "apellido_razon_social").alias("nombre_mediador"),
        F.concat(
            "forma_pago", F.when(F.col("fact_propia") == 1, "1").otherwise("0")
        ).alias("method"),
        "num_identificacion",
        "tipo_id_fiscal",
        "businessunit",
        "cod_pais",
    )
    concepts = (
        get_live_entries(catalog, "EARNINGCODE")
        .select("codigo", "name")
        .toDF("concepto", "concept_name")
    )
    routes = (
        filter_by_kind(catalog, "PAYMETHOD")
        .select("codigo", "name")
        .toDF("method", "route")
    )
    companies = filter_by_kind(catalog, "COMPANY").select(
        "idpais", F.col("name").alias("idsociedad")
    )

    payer_country = F.when(F.col("is_foreign"), FOREIGN_PAYER_COUNTRY).otherwise(
        F.col("cod_pais")
    )
    route = F.when(F.col("businessunit") == "Portugal", PORTUGAL_ROUTE).otherwise(
        F.col("route")
    )
    deposit_counts = (
        _get_regular_deposits(documents).groupBy("iddoc", "is_foreign").count()
    )
    enriched_payments = (
        attach(
            _get_payments(documents, catalog, months),
            deposit_counts,
            ["iddoc"],
            "inner",
        )
        .join(payees, "positionseq", "left")
        .join(concepts, "concepto", "left")
        .join(get_currencies(catalog), "unittypeforvalue", "left")
        .join(routes, "method", "left")
        .join(companies, F.col("idpais") == payer_country, "left")
        .select(
            "iddoc",
            "periodseq",
            F.to_date("createdate").alias("fecha_liquidacion"),
            "mediador",
            "nombre_mediador",
            F.when(F.col("concepto") == NOT_PAID, NOT_PAID)
            .otherwise(F.col("concept_name"))
            .alias("concepto"),
            F.col("importe").alias("imp_total"),
            "moneda",
            "num_identificacion",
            "tipo_id_fiscal",
            "idsociedad",
            F.concat(F.lit(TERMS_PREFIX), route).alias("cond_pago"),
            route.alias("viapago"),
            "count",
        )
    )
    return replicate_rows(enriched_payments, "count", spread_by="iddoc")


def items(documents: DataFrame, catalog: DataFrame, months: Months = None) -> DataFrame:
    """Return the settlement items of active periods, with the country name in Spanish."""
    column_renames = {
        "positionname": "mediador",
        "nombre_mediador": "nombre",
        "businessunitname": "pais",
    }
    with_periods = filter_by_months(
        filter_by_kind(documents, codes.ITEM), catalog, months
    ).join(get_periods(catalog, months), "periodseq")
    return (
        with_periods.withColumnsRenamed(column_renames)
        .replace("Spain", "España", "pais")
        .select(ITEM_COLUMNS)
    )


def join_items_to_lines(
    documents: DataFrame, catalog: DataFrame, months: Months = None
) -> DataFrame:
    headers = items(documents, catalog, months).select(
        "iddoc",
        "sociedad",
        "periodo",
        "concepto",
        "importe",
        "mediador",
        "nombre",
        "pais",
    )
    lines = filter_by_kind(documents, codes.ITEM_LINE).select(
        "iddoc",
        "idlinea",
        F.col("importe").alias("importe_detalle"),
        *LINE_DETAIL_COLUMNS,
    )
    return headers.join(lines, "iddoc").withColumnsRenamed(
        {"importe": "importe_total", "linenumber": "riesgo"}
    )


def reconcile_header_totals(documents: DataFrame) -> DataFrame:
    """Compare each distinct item and invoice that has lines with the sum of those lines.

    A duplicated header counts its lines once per copy. Both sides are aggregated before the join and the sums are
    multiplied by the copy count, which avoids building every header-line pair.
    """
    header_columns = ["tipo", "iddoc", "concepto", "importe"]
    headers = (
        filter_by_kind(documents, *HEADER_KIND_BY_LINE_KIND.values())
        .groupBy(*header_columns)
        .agg(F.count("*").alias("copies"))
    )
    lines = (
        filter_by_kind(documents, *HEADER_KIND_BY_LINE_KIND)
        .groupBy("iddoc", map_codes("tipo", HEADER_KIND_BY_LINE_KIND).alias("tipo"))
        .agg(F.count("*").alias("n_lines"), F.sum("importe").alias("lines_total"))
    )
    lines_total = (F.col("lines_total") * F.col("copies")).cast(MONEY_TOTAL_TYPE)
    difference = (F.col("importe") - lines_total).cast(MONEY_TOTAL_TYPE)
    return attach(headers, lines, ["iddoc", "tipo"], "inner").select(
        *header_columns,
        (F.col("n_lines") * F.col("copies")).alias("n_lines"),
        lines_total.alias("lines_total"),
        difference.alias("difference"),
        is_true(difference == 0).alias("balanced"),
    )


def get_invoice_lines_after(documents: DataFrame, cutoff: datetime) -> DataFrame:
    recent_invoices = filter_by_kind(documents, codes.INVOICE).where(
        F.col("createdate") > timestamp_literal(cutoff)
    )
    return semi_join(
        filter_by_kind(documents, codes.INVOICE_LINE).select(
            "iddoc", "idlinea", "importe"
        ),
        recent_invoices,
        ["iddoc"],
    )


def reconcile_earned_and_settled(
    credits: DataFrame, agents: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compare the commissions on collected receipts with the settled commission items, per period and agent."""
    agent_names = agents.groupBy("positionseq").agg(
        F.min("positionname").alias("positionname")
    )
    earned = (
        filter_commissions(credits)
        .where(F.col("estado_recibo") == codes.COLLECTED)
        .groupBy("periodseq", "positionseq")
        .agg(F.count("*").alias("n_credits"), F.sum("imp_comision").alias("earned"))
        .join(agent_names, "positionseq", "left")
    )
    settled = (
        filter_by_kind(documents, codes.ITEM)
        .where(
            F.col("periodseq").isNotNull()
            & F.col("concepto").isin(codes.CREDIT_CONCEPT, codes.SURETY_CONCEPT)
        )
        .select("periodseq", "positionname", "iddoc", "importe")
    )
    combined = earned.unionByName(settled, allowMissingColumns=True)
    combined = combined.fillna({"positionname": UNKNOWN_AGENT, "n_credits": 0})
    totals = combined.groupBy("periodseq", "positionname").agg(
        F.sum("n_credits").alias("n_credits"),
        F.count("iddoc").alias("n_items"),
        total("earned").alias("earned"),
        total("importe").alias("settled"),
    )
    difference = (F.col("earned") - F.col("settled")).cast(MONEY_TOTAL_TYPE)
    status = (
        F.when(F.col("n_items") == 0, "UNSETTLED")
        .when(F.col("n_credits") == 0, "UNEARNED")
        .when(difference == 0, "OK")
        .otherwise("DIFFERENT")
    )
    return totals.withColumns({"difference": difference, "status": status})
