"""Entry points for settlement. `months` restricts a report to the given months; the default is all months."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.defaults import RUN_TIME
from corretaje.functions.dates import Month, Months
from corretaje.operators.edits import delete_where
from corretaje.operators.joins import flag_matches, anti_join, filter_to_key_range
from corretaje.operators.maintenance import back_up_tables, delete_keys
from corretaje.operators.partitions import PartitionSelection
from corretaje.plans.operations.runs import get_pay_run_by_id, get_latest_pay_runs
from corretaje.plans.settlement import booking, instalments, issuing, reports
from corretaje.plans.settlement.accounting import build_ledger_entries
from corretaje.plans.settlement.auditing import trace_collected_receipts
from corretaje.plans.settlement.instalments import INSTALMENT_LAYOUT, INSTALMENTS_TABLE
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.catalog import (
    filter_by_months,
    collect_period_keys,
    get_period_partitions,
)
from corretaje.sources.schemas import DOCUMENTS, INVOICE_REGISTER, TIMESTAMP
from corretaje.sources.sheets import format_as_sheet
from corretaje.sources.warehouse import append, replace, replace_parts
from corretaje.sources.workspace import materialize

SETTLED_PAYMENTS_TABLE = "settled_payments"
UNSETTLED = "unsettled_payments"
LEDGER_TABLE = "accounting_entries"

_LATE_RUN_CUTOFF = datetime(2024, 2, 8, 17)
_DUE_BEFORE = date(2024, 2, 1)


def provisional_settlement(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Preview a settlement: one row per payment and deposit, with its concept, paying company and payment route."""
    office = BackOffice(spark, data_dir)
    return reports.trace_payments_to_deposits(
        office.documents, office.agents, office.catalog, months
    )


def settlement_headers(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the amounts settled in each period, by agent and concept."""
    office = BackOffice(spark, data_dir)
    return reports.items(office.documents, office.catalog, months)


def settlement_lines(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Return the receipts covered by each settlement item, with the item, agent and period details."""
    office = BackOffice(spark, data_dir)
    return reports.join_items_to_lines(office.documents, office.catalog, months)


def settlement_sheet(
    spark: SparkSession, data_dir: str, *, months: Months = None
) -> DataFrame:
    """Format the settlement lines as text for a spreadsheet, with decimal commas and empty strings for nulls."""
    return format_as_sheet(settlement_lines(spark, data_dir, months=months))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each settlement item and invoice with the sum of its lines to find those that do not balance."""
    return reports.reconcile_header_totals(BackOffice(spark, data_dir).documents)


def recent_invoice_lines(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = _LATE_RUN_CUTOFF
) -> DataFrame:
    """Return the lines of invoices created after `cutoff`, to inspect the output of a late run."""
    return reports.get_invoice_lines_after(
        BackOffice(spark, data_dir).documents, cutoff
    )


def credits_vs_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the commissions earned on collected receipts with the amounts settled, per agent and period."""
    office = BackOffice(spark, data_dir)
    return reports.reconcile_earned_and_settled(
        office.credits, office.agents, office.documents
    )


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each collected receipt to its settlement lines to find those dropped, unpaid or paid twice."""
    office = BackOffice(spark, data_dir)
    return trace_collected_receipts(
        office.receipts, office.transactions, office.credits, office.documents
    )


def settle_open_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: Month = Month(2024, 10),
    run_id: int | None = None,
    position: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Issue and return numbered items, invoices and their lines for the payments of a month's pay run.

    Settles all agents, or only `position` if given. Each payment is written either to `settled_payments`, with its
    item, or to `unsettled_payments`, with its hold reason (`obstacle`). One agent can therefore be settled early, a held
    payment is settled once its hold is resolved, and reruns are idempotent. Invoices from this job survive a rollback.

    Uses the month's latest pay run unless `run_id` selects another, from any month; payments created since the following
    run are then held. Invoices are added to the invoice register. An agent already in the register, for example with a
    manual invoice, gets items with status FACTURADO_APARTE and no second invoice.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    documents = office.documents
    catalog = office.catalog
    if run_id is None:
        pay_runs = get_latest_pay_runs(office.records, catalog, [month]).withColumn(
            "next_run", F.lit(None).cast(TIMESTAMP)
        )
    else:
        month, pay_runs = get_pay_run_by_id(office.records, catalog, run_id)
    in_scope = F.col("periodseq").isin(collect_period_keys(catalog, [month]))
    if position is not None:
        in_scope &= F.col("positionname") == position

    settled_payments = (
        warehouse.read(SETTLED_PAYMENTS_TABLE)
        if SETTLED_PAYMENTS_TABLE in warehouse
        else None
    )
    payments = issuing.get_open_payments(
        documents, office.agents, catalog, pay_runs, settled_payments, month
    ).where(in_scope)
    payments = materialize(
        issuing.flag_already_issued(materialize(payments), documents)
    )
    eligible_payments = payments.where(F.isnull("obstacle"))
    held_payments = payments.where(F.isnotnull("obstacle"))
    if UNSETTLED in warehouse:
        out_of_scope_payments = delete_where(warehouse.read(UNSETTLED), in_scope)
        held_payments = held_payments.union(
            anti_join(
                out_of_scope_payments, payments, ["iddoc", "positionseq", "periodseq"]
            )
        )

    credits = filter_by_months(office.credits, catalog, [month])
    transactions = filter_to_key_range(
        office.transactions, credits, "salestransactionseq"
    )
    items = issuing.build_new_items(
        issuing.flag_invoiced_separately(
            eligible_payments, office.invoice_register, documents
        ),
        documents,
    )
    new_documents = issuing.build_new_documents(
        items, documents, credits, transactions, catalog, month, run_time
    )
    changes = [
        append(
            SETTLED_PAYMENTS_TABLE,
            issuing.link_payments_to_items(eligible_payments, items),
        ),
        replace(UNSETTLED, held_payments),
    ]
    with warehouse.publication() as publication:
        new_documents = publication.write(
            *office.extend(DOCUMENTS, new_documents), *changes
        )[DOCUMENTS.name]
        publication.write(
            *office.extend(
                INVOICE_REGISTER,
                filter_by_kind(new_documents, codes.INVOICE)[INVOICE_REGISTER.columns],
            )
        )
    return new_documents


def backdate_settlement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: str | DataFrame | Mapping[int, date],
) -> DataFrame:
    """Book settlement items on a date other than their issue date, such as the last day of their period.

    `dates` is a Parquet path, DataFrame or mapping of `iddoc` to `fecha_alta`. Items are written to `booked_items` with
    all their columns; those not in `dates` keep their current booking date. Returns every item with its issue date
    (`old_fecha_alta`), its booking date, and a `backdated` flag for the items in this request.
    """
    if isinstance(dates, Mapping):
        dates = spark.createDataFrame(list(dates.items()), booking.BOOKING_REQUEST.ddl)
    office = BackOffice(spark, data_dir, out_dir)
    requested_dates = booking.get_requested_dates(
        spark.read.parquet(dates) if isinstance(dates, str) else dates
    )
    office.warehouse.publish(*booking.book_items(office, requested_dates))
    items = flag_matches(
        office.warehouse.read(booking.BOOKED_ITEMS_TABLE),
        requested_dates,
        ["iddoc"],
        "backdated",
    )
    output_columns = [
        "iddoc",
        "periodseq",
        "positionname",
        "concepto",
        "importe",
        "createdate",
    ]
    return items.select(
        *output_columns,
        F.to_date("createdate").alias("old_fecha_alta"),
        "fecha_alta",
        "backdated",
    )


def rollback_settlement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: Month = Month(2024, 1),
    cutoff: datetime = _LATE_RUN_CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Roll back a month's late settlement run and return the remaining items and lines for all periods.

    Backs up all documents, then deletes the run's items and their lines in one change, which reopens their payments.
    Invoices are kept. If the documents are already in the output directory, only the data that run wrote is rewritten.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    back_up_tables(warehouse, {DOCUMENTS.name: office.documents}, run_time.date())
    late_items = issuing.find_late_items(
        office.documents, office.catalog, month, cutoff
    )
    keys_to_delete = issuing.get_item_and_line_keys(late_items)
    initial_write = replace(
        DOCUMENTS.name,
        anti_join(office.documents, keys_to_delete, keys_to_delete.columns),
    )
    warehouse.publish(
        *(
            delete_keys(
                warehouse, [DOCUMENTS.name], keys_to_delete, keys_to_delete.columns
            )
            or [initial_write]
        ),
        *delete_keys(warehouse, [booking.BOOKED_ITEMS_TABLE], late_items, ["iddoc"]),
        *delete_keys(
            warehouse, [SETTLED_PAYMENTS_TABLE], late_items.toDF("item"), ["item"]
        ),
    )
    output_columns = [
        "tipo",
        "iddoc",
        "idlinea",
        "periodseq",
        "concepto",
        "importe",
        "createdate",
    ]
    return filter_by_kind(office.documents, codes.ITEM, codes.ITEM_LINE).select(
        output_columns
    )


def accounting_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: Months = None,
    day: date | None = None,
) -> DataFrame:
    """Recompute, overwrite and return the ledger postings for the given months, one data date, or all periods.

    A commission is expensed once, falls due on collection and is cleared by settlement; every entry balances.
    """
    if months is not None and day is not None:
        raise ValueError("Give months or a day, not both")
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    entries = build_ledger_entries(office, months, day)
    partitions = get_period_partitions(office.catalog, months)
    in_scope = F.lit(True)
    if day is not None and LEDGER_TABLE in warehouse:
        # The ledger is partitioned by period, so rewrite every partition with existing or new postings for that day.
        entries = materialize(entries)
        in_scope = F.col("fechadatos") == F.lit(day)
        affected_periods = (
            warehouse.read(LEDGER_TABLE)
            .where(in_scope)
            .union(entries)
            .select("periodseq")
            .distinct()
        )
        partitions = [str(key) for (key,) in affected_periods.collect()]
        entries = delete_where(
            warehouse.read(LEDGER_TABLE, partitions), in_scope
        ).union(entries)
    change = replace_parts(
        LEDGER_TABLE,
        entries.hint("rebalance", "periodseq"),
        F.col("periodseq"),
        partitions,
    )
    return warehouse.publish(change)[LEDGER_TABLE].where(in_scope)


def overdue_instalments(
    spark: SparkSession, data_dir: str, *, due_before: date = _DUE_BEFORE
) -> DataFrame:
    """Return the unpaid instalments that were due before `due_before`."""
    latest_instalments = instalments.get_latest_instalments(
        BackOffice(spark, data_dir).lines
    )
    return latest_instalments.where(instalments.is_overdue(due_before)).drop(
        "batchname"
    )


def reload_instalments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    paid_on: date = date(2023, 9, 30),
    due_before: date = _DUE_BEFORE,
) -> DataFrame:
    """Reopen the instalments paid on `paid_on` so they are reloaded. Returns all instalments, flagging overdue ones."""
    office = BackOffice(spark, data_dir, out_dir)
    updated_instalments = materialize(
        instalments.reopen_instalments(
            instalments.get_latest_instalments(office.lines), paid_on, due_before
        )
    )
    target = PartitionSelection.of(
        office.warehouse, INSTALMENTS_TABLE, INSTALMENT_LAYOUT
    )
    office.warehouse.publish(
        *target.made_equal_to(updated_instalments.drop("old_estado", "overdue"))
    )
    return updated_instalments.select(
        *instalments.INSTALMENT_DETAIL_COLUMNS, "old_estado", "estado", "overdue"
    )
