"""Row-level commission reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.amounts import APPLIED_RATE_TYPE, round_to_cents
from corretaje.functions.dates import Months, in_months
from corretaje.functions.keys import commission_kind, is_commission
from corretaje.functions.text import replace_commas
from corretaje.operators.joins import anti_join, filter_to_key_range
from corretaje.sources.catalog import get_currencies, filter_by_months, get_periods
from corretaje.sources.sheets import format_as_sheet
from corretaje.sources.slots import (
    select_agent_columns,
    select_credit_columns,
    select_transaction_columns,
)

PREMIUM_COLUMNS = """
    creditseq periodo cia sucursal divisa tipo_agente mediador nombre_mediador submediador nombre_submediador modalidad
    num_poliza num_recibo anualidad num_fianza tomador fec_efecanua fec_emisrec fec_cobro tpo_prima cod_riesgo ambito
    imp_total por_comision imp_comision tpo_comision estado_recibo fechadatos moneda traspaso p_intermediacion
    orderid linenumber sublinenumber tipo_mvto id_situacion
""".split()

# Stored results contain the report columns plus the keys needed to trace each row back to its sources.
RESULT_COLUMNS = [
    *PREMIUM_COLUMNS,
    "estado_txn_recibo",
    "periodseq",
    "positionseq",
    "salestransactionseq",
]

SHEET_COLUMNS = """
    periodo nombre_mediador tomador num_aval fec_cobro fechadatos imp_total por_comision imp_comision
""".split()

OTHER_CONCEPT_COLUMNS = """
    creditseq periodo tipo_agente mediador nombre_mediador submediador nombre_submediador
    concepto descripcion fec_pago valor
""".split()

SERVICE_COLUMNS = """
    creditseq periodo cia sucursal divisa tipo_agente mediador nombre_mediador submediador modalidad
    num_poliza num_recibo num_fianza tomador fec_emisrec fec_cobro
    imp_total por_comision imp_comision tpo_comision estado_recibo fechadatos moneda traspaso
""".split()

DIRECT_COLUMNS = """
    salestransactionseq cia sucursal divisa mediador submediador modalidad num_poliza num_recibo anualidad num_fianza
    tomador fec_efecanua fec_emisrec fec_cobro tpo_prima cod_riesgo ambito imp_total fecha_datos fichero_carga
""".split()

UNCREDITED_COLUMNS = """
    salestransactionseq cia sucursal divisa tipo_agente mediador nombre_mediador submediador nombre_submediador
    modalidad num_poliza num_recibo num_fianza tomador fec_emisrec fec_cobro_situacion imp_total fechadatos
    orderid linenumber sublinenumber productid
""".split()


def _with_agent_and_transaction(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months,
) -> DataFrame:
    """Left join credits in live periods to their agents and transactions.

    `positionseq` and `salestransactionseq` are null where the respective join has no match. Agents are joined first
    so that the wide transaction columns are shuffled at most once.
    """
    if months is not None:
        credits = filter_by_months(credits, catalog, months)
        transactions = filter_to_key_range(transactions, credits, "salestransactionseq")
    key_renames = {
        "positionseq": "credited_position",
        "salestransactionseq": "credited_transaction",
    }
    return (
        select_credit_columns(credits)
        .withColumnsRenamed(key_renames)
        .join(get_periods(catalog, months), "periodseq")
        .join(
            select_agent_columns(agents),
            F.col("credited_position") == F.col("positionseq"),
            "left",
        )
        .join(
            select_transaction_columns(transactions),
            F.col("credited_transaction") == F.col("salestransactionseq"),
            "left",
        )
    )


def _with_currency_and_share(
    df: DataFrame, catalog: DataFrame, live_currencies: bool
) -> DataFrame:
    """Add the currency name and the credited agent's share, with one row per matching currency and assignment.

    The added columns are null if there is no match. Assignments are nested in their transaction, so they need no join.
    """
    position_names = F.col("assignments.positionname")
    shares = F.filter(
        "assignments.genericnumber1",
        lambda _, index: position_names[index] == F.col("positionname"),
    )
    with_currency = df.join(
        get_currencies(catalog, live_only=live_currencies), "unittypeforvalue", "left"
    )
    return with_currency.withColumn("share", F.explode_outer(shares))


def premium_results(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months = None,
) -> DataFrame:
    """Return all premium commissions with RESULT_COLUMNS. Duplicates in a joined table produce duplicate rows."""
    enriched = _with_agent_and_transaction(
        credits.where(is_commission()), transactions, agents, catalog, months
    )
    derived_cols = {
        "tpo_comision": commission_kind(),
        "por_comision": F.col("por_comision").cast(APPLIED_RATE_TYPE),
        "p_intermediacion": (F.col("share") * 100).cast("decimal(20,2)"),
    }
    return (
        _with_currency_and_share(enriched, catalog, live_currencies=True)
        .withColumns(derived_cols)
        .select(RESULT_COLUMNS)
    )


def premium_sheet(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months = None,
) -> DataFrame:
    """Return all premium commissions formatted as strings for spreadsheet export."""
    enriched = _with_agent_and_transaction(
        credits.where(is_commission()), transactions, agents, catalog, months
    )
    with_rate = enriched.withColumn(
        "por_comision", F.col("por_comision").cast(APPLIED_RATE_TYPE)
    )
    return format_as_sheet(with_rate, SHEET_COLUMNS, keys=["creditseq"])


def other_concept_lines(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months = None,
    *,
    live_currencies: bool = False,
) -> DataFrame:
    """Return subsidies, agency costs and loan instalments, repeated per currency version unless `live_currencies`."""
    other_credits = credits.where(F.col("name").isin(*codes.OTHER_CONCEPT_RULES))
    enriched = _with_agent_and_transaction(
        other_credits, transactions, agents, catalog, months
    )
    # These transactions have no policy, so the policy and receipt number columns hold the concept and its description.
    renames = {
        "num_poliza": "concepto",
        "num_recibo": "descripcion",
        "fechadatos": "fec_pago",
    }
    enriched = _with_currency_and_share(
        enriched, catalog, live_currencies
    ).withColumnsRenamed(renames)
    return enriched.withColumn("valor", round_to_cents("value")).select(
        OTHER_CONCEPT_COLUMNS
    )


def service_lines(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    months: Months = None,
    *,
    live_currencies: bool = False,
) -> DataFrame:
    """Return commissions on service income, repeated per currency version unless `live_currencies`."""
    service_credits = credits.where(F.col("name") == codes.SERVICE_RULE)
    enriched = _with_agent_and_transaction(
        service_credits, transactions, agents, catalog, months
    )
    derived_cols = {
        "tpo_comision": F.lit("Ingresos Servicios"),
        "por_comision": round_to_cents("por_comision"),
    }
    return (
        _with_currency_and_share(enriched, catalog, live_currencies)
        .withColumns(derived_cols)
        .select(SERVICE_COLUMNS)
    )


def direct_lines(transactions: DataFrame, months: Months = None) -> DataFrame:
    """Return transactions without an agent, excluding order lines that were sent with an agent in any month."""
    candidates = transactions.where(
        (F.col("estado") == codes.WITHOUT_AGENT) & in_months("compensationdate", months)
    )
    sent = transactions.where(F.col("estado") == codes.SENT)
    direct = anti_join(
        select_transaction_columns(candidates),
        sent,
        ["orderid", "linenumber", "sublinenumber"],
    )
    return direct.withColumns(
        {
            "mediador": F.lit(codes.DIRECT_CHANNEL),
            "submediador": F.lit(codes.PRINCIPAL_SUBKEY),
            "tomador": replace_commas("tomador"),
            "fecha_datos": F.col("fechadatos"),
            "fichero_carga": F.col("batchname"),
        }
    ).select(DIRECT_COLUMNS)


def uncredited_lines(
    transactions: DataFrame,
    credits: DataFrame,
    agents: DataFrame,
    months: Months = None,
) -> DataFrame:
    """Return transactions with no matching credit in any period, with one row per assignment."""
    candidates = select_transaction_columns(
        transactions.where(in_months("compensationdate", months))
    )
    if months is not None:
        credits = filter_to_key_range(credits, candidates, "salestransactionseq")
    uncredited = anti_join(candidates, credits, ["salestransactionseq"]).withColumn(
        "to", F.explode_outer("assignments")
    )
    enriched = uncredited.join(
        select_agent_columns(agents),
        F.col("to.positionname") == F.col("positionname"),
        "left",
    )
    # Take the agent codes from the assignment so they are populated even when the agent lookup has no match.
    agent_codes = {
        "mediador": F.col("to.genericattribute2"),
        "submediador": F.col("to.genericattribute3"),
    }
    return enriched.withColumns(agent_codes).select(UNCREDITED_COLUMNS)
