"""Double-entry postings for the general ledger.

A commission is expensed once, when its receipt is issued. Each event then transfers it between accounts:

    receipt issued      expense -> accrued      reversed by an annulment
    receipt collected   accrued -> due          reversed by a return
    item settled        due     -> settled

Amounts not tied to a receipt, such as subsidies, go directly from expense to due. Reversals are negative amounts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions import map_codes
from corretaje.functions.amounts import to_money_total, total
from corretaje.functions.dates import Months, in_range, is_not_removed
from corretaje.operators.joins import attach, filter_to_key_range
from corretaje.operators.lookups import AMBIGUOUS, OK, lookup_one, matches
from corretaje.plans.settlement.earnings import with_concept
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.catalog import get_currencies, filter_by_months, get_periods

# Account usage codes (`uso`) in the chart of accounts.
EXPENSE = "GASTO"
ACCRUED = "DEVENGADO"
DUE = "EXIGIBLE"
SETTLED = "LIQUIDADO"

# Maps each entry origin to its (debit, credit) account usage codes.
_DEBIT_CREDIT_USES = {
    "ACCRUAL": (EXPENSE, ACCRUED),
    "COLLECTION": (ACCRUED, DUE),
    "DIRECT": (EXPENSE, DUE),
    "SETTLEMENT": (DUE, SETTLED),
}
_BOOKING_KEY = ["periodseq", "fechadatos", "sociedad", "moneda", "concepto"]
_ENTRY_KEY = [*_BOOKING_KEY, "productid"]


def _build_postings(amounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Split each amount into a debit and a credit, sum by entry and usage, and add the account and its lookup status."""
    debit_use, credit_use = (
        map_codes("origen", dict(zip(_DEBIT_CREDIT_USES, uses)))
        for uses in zip(*_DEBIT_CREDIT_USES.values())
    )
    debit_credit_rows = F.stack(
        F.lit(2), debit_use, "importe", F.lit(None), credit_use, F.lit(None), "importe"
    )
    postings = amounts.select(
        *_ENTRY_KEY, debit_credit_rows.alias("uso", "debe", "haber")
    )
    totals = postings.groupBy(*_ENTRY_KEY, "uso").agg(
        total("debe").alias("debe"), total("haber").alias("haber")
    )
    with_accounts = lookup_one(
        totals,
        accounts.where(is_not_removed()),
        ["sociedad", "concepto", "uso"],
        ["cuenta"],
        "account",
    )
    status = (
        F.when(F.isnull("sociedad"), "NO_COMPANY")
        .when(matches("account") == 0, "NO_ACCOUNT")
        .when(matches("account") == 1, OK)
        .otherwise(AMBIGUOUS)
    )
    return with_accounts.select(
        *_ENTRY_KEY,
        "uso",
        "account.cuenta",
        status.alias("account_status"),
        "debe",
        "haber"
    )


def _get_paying_companies(agents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return exactly one `sociedad` per position: the group company in the agent's country."""
    companies = filter_by_kind(catalog, "COMPANY").select(
        F.col("idpais").alias("cod_pais"), "name"
    )
    return (
        agents.join(companies, "cod_pais")
        .groupBy("positionseq")
        .agg(F.min("name").alias("sociedad"))
    )


def _get_earned_amounts(
    office: BackOffice, months: Months, day: date | None
) -> DataFrame:
    """Return the credit amounts to post, with their entry origin (`origen`)."""
    credits = filter_by_months(office.credits, office.catalog, months)
    transactions = office.transactions
    if day is not None:
        transactions = transactions.where(
            in_range("compensationdate", day, day + timedelta(1))
        )
        credits = filter_to_key_range(credits, transactions, "salestransactionseq")
    elif months is not None:
        transactions = filter_to_key_range(transactions, credits, "salestransactionseq")
    receipt_status = F.col("estado_recibo")
    origin = (
        F.when(F.col("concepto") == codes.OTHER_CONCEPT, "DIRECT")
        .when(receipt_status.isin(codes.ISSUED, codes.ANNULLED), "ACCRUAL")
        .when(receipt_status.isin(codes.COLLECTED, codes.RETURNED), "COLLECTION")
    )
    transaction_details = transactions.select(
        "salestransactionseq",
        "productid",
        F.to_date("compensationdate").alias("fechadatos"),
    )
    currency_names = (
        get_currencies(office.catalog)
        .groupBy("unittypeforvalue")
        .agg(F.min("moneda").alias("moneda"))
    )
    earnings = (
        with_concept(credits).withColumn("origen", origin).dropna(subset="origen")
    )
    earnings = attach(
        earnings, _get_paying_companies(office.agents, office.catalog), ["positionseq"]
    )
    earnings = attach(earnings, currency_names, ["unittypeforvalue"]).join(
        transaction_details, "salestransactionseq", "inner" if day else "left"
    )
    return earnings.select(*_ENTRY_KEY, "origen", "importe")


def _get_settled_amounts(
    office: BackOffice, months: Months, day: date | None
) -> DataFrame:
    """Return the settlement line amounts. Items and lines are aggregated before the join to avoid row explosion."""
    items = filter_by_months(
        filter_by_kind(office.documents, codes.ITEM), office.catalog, months
    )
    lines = filter_by_kind(office.documents, codes.ITEM_LINE)
    if day is not None:
        items = items.where(in_range("createdate", day, day + timedelta(1)))
    if day is not None or months is not None:
        lines = filter_to_key_range(lines, items, "iddoc")
    item_counts = (
        items.distinct()
        .withColumn("fechadatos", F.to_date("createdate"))
        .groupBy("iddoc", *_BOOKING_KEY)
        .count()
    )
    product_totals = (
        lines.distinct()
        .groupBy("iddoc", "productid")
        .agg(total("importe").alias("importe"))
    )
    amount = to_money_total(F.col("importe") * F.col("count"))
    return attach(product_totals, item_counts, ["iddoc"], "inner").select(
        *_ENTRY_KEY, F.lit("SETTLEMENT"), amount
    )


def build_ledger_entries(
    office: BackOffice, months: Months = None, day: date | None = None
) -> DataFrame:
    """Build the postings for active periods, summed by data date, company, currency, concept, product and usage.

    A credit takes its date and product from its transaction, and its company from its agent. A settlement line takes
    everything except the product from its item. Duplicate items and lines are posted once. `cuenta` is null unless
    exactly one active account matches the company, concept and `uso`; `account_status` gives the reason.
    """
    amounts = _get_earned_amounts(office, months, day).union(
        _get_settled_amounts(office, months, day)
    )
    return _build_postings(
        amounts.join(get_periods(office.catalog), "periodseq", "left_semi"),
        office.accounts,
    )
