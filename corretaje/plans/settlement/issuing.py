"""Issue a period's settlement documents from its payments, and roll back late runs.

Each agent gets one item per concept and currency, and one invoice per currency that lists those items. An item's lines
are its underlying credits, plus one adjustment line if they do not sum to the payment, so every document balances.
An item stores the ID of the pay run it settles in `genericattribute1`.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.amounts import round_to_cents
from corretaje.functions.dates import Month, timestamp_literal
from corretaje.functions.fields import read_integer
from corretaje.functions.text import full_name
from corretaje.operators.joins import (
    attach,
    flag_matches,
    semi_join,
    materialize_keys,
    anti_join,
)
from corretaje.operators.ordering import (
    allocate_keys,
    top_row_per_group,
    add_group_row_number,
)
from corretaje.plans.settlement.earnings import filter_payable, get_earnings
from corretaje.plans.settlement.reports import (
    LINE_DETAIL_COLUMNS,
    NOT_PAID,
    flag_backed_payments,
)
from corretaje.sources.back_office import filter_by_kind
from corretaje.sources.catalog import (
    get_companies,
    get_unique_currency_names,
    filter_by_months,
)
from corretaje.sources.schemas import DOCUMENTS, identity_mapping
from corretaje.sources.slots import select_transaction_columns
from corretaje.sources.workspace import materialize

# Item statuses: the invoice was issued with the item, or the agent was invoiced separately.
INVOICED = "FACTURADO"
INVOICED_SEPARATELY = "FACTURADO_APARTE"

# An operation code is the order's modality and policy, right-padded with zeros.
OPERATION_PREFIX_LENGTH = 11
OPERATION_LENGTH = 20

_AGENT_PERIOD_KEY = ["periodseq", "positionname"]
_INVOICE_KEY = [*_AGENT_PERIOD_KEY, "moneda"]
_INVOICE_CONCEPT_KEY = [*_INVOICE_KEY, "concepto"]
_EARNING_KEY = ["positionseq", "periodseq", "concepto", "moneda"]
_PAYMENT_KEY = ["iddoc", "positionseq", "periodseq", "concepto", "unittypeforvalue"]
_PAYEE_COLUMNS = [
    "positionname",
    "nombre_mediador",
    "num_identificacion",
    "businessunitname",
    "sociedad",
]


def get_open_payments(
    documents: DataFrame,
    agents: DataFrame,
    catalog: DataFrame,
    pay_runs: DataFrame,
    settled_payments: DataFrame | None,
    month: Month,
) -> DataFrame:
    """Return the month's distinct unsettled payments, with their agent and the `run_id` of the pay run.

    `settled_payments` holds the `link_payments_to_items` output of earlier runs. An item missing from it was issued
    externally and is assumed to settle all payments for its agent, concept and currency. `obstacle` is the reason a
    payment cannot be settled, or null if it can.
    """
    payees = top_row_per_group(agents, ["positionseq"], ["positionname"]).select(
        "positionseq",
        "positionname",
        full_name("nombre", "apellido_razon_social").alias("nombre_mediador"),
        "num_identificacion",
        F.col("businessunit").alias("businessunitname"),
        "cod_pais",
    )
    payments = flag_backed_payments(documents, catalog, [month]).distinct()
    payments = attach(
        payments, pay_runs.select("periodseq", "run_id", "next_run"), ["periodseq"]
    )
    payments = attach(
        payments, get_unique_currency_names(catalog), ["unittypeforvalue"]
    )
    payments = attach(
        payments,
        attach(payees, get_companies(catalog), {"idpais": "cod_pais"}),
        ["positionseq"],
    )
    hold_reason = (
        F.when(F.col("run_id").isNull(), "NO_PAY_RUN")
        .when(F.col("createdate") >= F.col("next_run"), "LATER_PAY_RUN")
        .when(~F.col("is_backed"), "NO_DEPOSIT")
        .when(F.col("concepto") == NOT_PAID, "NOT_TO_BE_PAID")
        .when(
            F.col("concepto").isNull()
            | F.col("importe").isNull()
            | F.col("moneda").isNull(),
            "INCOMPLETE",
        )
        .when(F.col("positionname").isNull(), "UNKNOWN_AGENT")
    )
    external_items = filter_by_months(
        filter_by_kind(documents, codes.ITEM), catalog, [month]
    )
    if settled_payments is not None:
        payments = anti_join(payments, settled_payments, _PAYMENT_KEY)
        external_items = anti_join(external_items, settled_payments, {"item": "iddoc"})
    return (
        anti_join(payments, external_items, _INVOICE_CONCEPT_KEY)
        .withColumn("obstacle", hold_reason)
        .drop("next_run")
    )


def flag_already_issued(payments: DataFrame, documents: DataFrame) -> DataFrame:
    """Flag the documents that earlier runs issued for each payment's agent, concept and currency, to avoid duplicates.

    `has_item`: an item already lists the credits. `is_invoiced`: an invoice exists whose item was rolled back. That
    invoice is reused if the payments still sum to its amount; otherwise their `obstacle` is set to INVOICE_DIFFERS.
    """
    invoices = (
        semi_join(filter_by_kind(documents, codes.INVOICE), payments, _INVOICE_KEY)
        .select("iddoc", *_INVOICE_KEY)
        .distinct()
    )
    invoice_lines = attach(
        filter_by_kind(documents, codes.INVOICE_LINE).drop(*_INVOICE_KEY),
        invoices,
        ["iddoc"],
        "inner",
    )
    items = semi_join(filter_by_kind(documents, codes.ITEM), payments, _INVOICE_KEY)
    eligible_payments = payments.where(F.isnull("obstacle")).withColumn(
        "tipo", F.lit(codes.PAYMENT)
    )
    amount_dfs = [
        df.select(*_INVOICE_CONCEPT_KEY, "tipo", "importe")
        for df in (invoice_lines, items, eligible_payments)
    ]

    is_invoice_line = F.col("tipo") == codes.INVOICE_LINE
    n_items = F.count_if(F.col("tipo") == codes.ITEM)
    balances = (
        reduce(DataFrame.union, amount_dfs)
        .groupBy(*_INVOICE_CONCEPT_KEY)
        .agg(
            (n_items > 0).alias("has_item"),
            (F.count_if(is_invoice_line) > n_items).alias("is_invoiced"),
            F.sum(
                F.when(is_invoice_line, F.col("importe")).otherwise(-F.col("importe"))
            ).alias("difference"),
        )
    )
    mismatch_reason = F.when(
        F.col("is_invoiced") & (F.col("difference") != 0), "INVOICE_DIFFERS"
    )
    with_balances = attach(payments, balances, _INVOICE_CONCEPT_KEY)
    return with_balances.withColumn(
        "obstacle", F.coalesce("obstacle", mismatch_reason)
    ).drop("difference")


def flag_invoiced_separately(
    payments: DataFrame, invoice_register: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add `is_apart`, true if the agent has a manual or external invoice in the period but no item yet.

    That invoice is assumed to cover these payments, so they get items but no second invoice.
    """
    internal_invoices = filter_by_kind(documents, codes.INVOICE)
    external_invoices = anti_join(
        semi_join(invoice_register, payments, _AGENT_PERIOD_KEY),
        internal_invoices,
        ["iddoc", *_AGENT_PERIOD_KEY],
    )
    flagged = flag_matches(
        payments,
        anti_join(
            external_invoices, filter_by_kind(documents, codes.ITEM), _AGENT_PERIOD_KEY
        ),
        _AGENT_PERIOD_KEY,
        "is_apart",
    )
    return flagged.withColumn("is_invoiced", F.col("is_invoiced") | F.col("is_apart"))


def _sum_amount() -> Column:
    return round_to_cents(F.sum("importe")).alias("importe")


def _assign_document_numbers(
    df: DataFrame, order_by: list[str], documents: DataFrame, *kinds: str
) -> DataFrame:
    """Add `iddoc`, continuing the sequence for `kinds`. Lines count too, so new headers never match orphaned lines."""
    return allocate_keys(
        df, order_by, "iddoc", filter_by_kind(documents, *kinds).select("iddoc")
    )


def build_new_items(payments: DataFrame, documents: DataFrame) -> DataFrame:
    """Aggregate payments into settlement items, continuing the numbering in `documents` without gaps."""
    totals = payments.groupBy(
        *_EARNING_KEY, *_PAYEE_COLUMNS, "run_id", "has_item", "is_invoiced", "is_apart"
    ).agg(_sum_amount())
    order_by = [*_INVOICE_KEY, "is_invoiced", "concepto", "positionseq"]
    return _assign_document_numbers(
        totals, order_by, documents, codes.ITEM, codes.ITEM_LINE
    )


def link_payments_to_items(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Return each payment with the document number of the `item` that settles it."""
    item_numbers = items.select(*_EARNING_KEY, F.col("iddoc").alias("item"))
    return attach(payments, item_numbers, _EARNING_KEY).select(
        *_PAYMENT_KEY, "importe", "item"
    )


def _build_item_lines(
    items: DataFrame, credits: DataFrame, transactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    items_to_detail = items.where(~F.col("has_item")).select(*_EARNING_KEY, "iddoc")
    payable_earnings = attach(
        filter_payable(get_earnings(credits)),
        get_unique_currency_names(catalog),
        ["unittypeforvalue"],
    )
    transaction_details = select_transaction_columns(transactions).select(
        "salestransactionseq",
        F.rpad(
            F.substring("orderid", 1, OPERATION_PREFIX_LENGTH), OPERATION_LENGTH, "0"
        ).alias("cod_operacion"),
        read_integer(F.coalesce("num_fianza", F.lit("0"))).alias("cod_aval"),
        F.col("num_recibo").try_cast("int").alias("num_recibo"),
        "linenumber",
        "productid",
        "eventtypeid",
    )
    credit_lines = attach(
        payable_earnings, items_to_detail, _EARNING_KEY, "inner"
    ).join(transaction_details, "salestransactionseq", "left")
    credit_lines = materialize(
        credit_lines.select("iddoc", "creditseq", "importe", *LINE_DETAIL_COLUMNS)
    )

    signed_amounts = items.select("iddoc", "importe").union(
        credit_lines.select("iddoc", -F.col("importe"))
    )
    adjustments = (
        signed_amounts.groupBy("iddoc")
        .agg(round_to_cents(F.sum("importe")).alias("importe"))
        .where(F.col("importe") != 0)
    )
    lines = credit_lines.unionByName(adjustments, allowMissingColumns=True)
    return add_group_row_number(
        lines, ["iddoc"], [F.col("creditseq").asc_nulls_last()], "idlinea"
    )


def build_new_documents(
    items: DataFrame,
    documents: DataFrame,
    credits: DataFrame,
    transactions: DataFrame,
    catalog: DataFrame,
    month: Month,
    run_time: datetime,
) -> DataFrame:
    """Build the document rows for the new items and their lines, plus invoices for the items not yet invoiced."""
    uninvoiced_items = items.where(~F.col("is_invoiced"))
    # An invoice's items are numbered consecutively, so line numbers can be derived without a window function.
    invoice_totals = uninvoiced_items.groupBy(*_INVOICE_KEY).agg(
        _sum_amount(), F.min("iddoc").alias("first_item")
    )
    invoices = _assign_document_numbers(
        invoice_totals, ["first_item"], documents, codes.INVOICE, codes.INVOICE_LINE
    )
    invoice_lines = attach(
        uninvoiced_items.withColumnRenamed("iddoc", "item"),
        invoices.drop("importe"),
        _INVOICE_KEY,
        "inner",
    )

    createdate_mapping = {"createdate": timestamp_literal(run_time)}
    status = F.when(F.col("is_apart"), INVOICED_SEPARATELY).otherwise(INVOICED)
    item_mapping = {
        **identity_mapping(*_EARNING_KEY, *_PAYEE_COLUMNS),
        **createdate_mapping,
        "estado": status,
        "genericattribute1": "run_id",
    }
    sources_by_kind = {
        codes.ITEM: (items, item_mapping),
        codes.ITEM_LINE: (
            _build_item_lines(items, credits, transactions, catalog),
            identity_mapping("idlinea", *LINE_DETAIL_COLUMNS),
        ),
        codes.INVOICE: (
            invoices,
            {
                **identity_mapping(*_INVOICE_KEY),
                **createdate_mapping,
                "concepto": F.lit(f"Liquidación de {month.name}"),
            },
        ),
        codes.INVOICE_LINE: (
            invoice_lines,
            {
                "idlinea": F.col("item") - F.col("first_item") + 1,
                "concepto": "concepto",
            },
        ),
    }
    document_dfs = [
        DOCUMENTS.shape(
            df,
            {
                **identity_mapping("iddoc", "importe"),
                "tipo": F.lit(kind),
                **column_mapping,
            },
        )
        for kind, (df, column_mapping) in sources_by_kind.items()
    ]
    return reduce(DataFrame.union, document_dfs)


def find_late_items(
    documents: DataFrame, catalog: DataFrame, month: Month, cutoff: datetime
) -> DataFrame:
    """Return the document numbers (`iddoc`) of the month's items created after the cutoff."""
    late_items = filter_by_kind(documents, codes.ITEM).where(
        F.col("createdate") > timestamp_literal(cutoff)
    )
    return materialize_keys(filter_by_months(late_items, catalog, [month]), ["iddoc"])


def get_item_and_line_keys(items: DataFrame) -> DataFrame:
    """Return the (iddoc, tipo) keys of the items and their lines. Invoices and payments use separate sequences."""
    return items.select(
        "iddoc", F.explode(F.lit([codes.ITEM, codes.ITEM_LINE])).alias("tipo")
    )
