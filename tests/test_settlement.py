from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corretaje.codes import OPEN_END_DATE
from corretaje.functions.dates import Month
from corretaje.plans.settlement import queries
from corretaje.plans.settlement.booking import BOOKED_ITEMS_TABLE
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.warehouse import Warehouse, append
from tests.building import to_multiset, make_period, count_rows_written, values

SEPTEMBER = Month(2024, 9)
OCTOBER = Month(2024, 10)
CATALOG = [
    make_period(1, OCTOBER),
    make_period(2, SEPTEMBER),
    {"seq": 9, "tipo": "UNITTYPE", "name": "EUR"},
]
PAY_RUN = {"tipo": "RUN", "periodseq": 1, "texto": "CompensateAndPay"}


def make_payment_rows(
    number: int,
    agent: int,
    concept: str,
    amount: int,
    deposit: str = "D_SP_Credito",
    **more,
) -> list[dict]:
    payment_fields = {
        "positionseq": agent,
        "unittypeforvalue": 9,
        "concepto": concept,
        "importe": Decimal(amount),
    }
    return [
        {"iddoc": number, "tipo": "PAGO", "periodseq": 1, **payment_fields, **more},
        {"iddoc": number, "tipo": "DEPOSITO", "concepto": deposit},
    ]


def make_credit(amount: int, state: str = "CB", **more) -> dict:
    return {
        "genericnumber3": Decimal(amount),
        "genericattribute9": state,
        "unittypeforvalue": 9,
        **more,
    }


@pytest.fixture
def open_period(tables) -> str:
    return tables(
        catalogo=CATALOG,
        registro_procesos=[PAY_RUN],
        modificar_mediador=[
            {"positionname": "A"},
            {"positionname": "B"},
            {"positionseq": 2, "positionname": "B"},
        ],
        cs_credit=[
            make_credit(30),
            make_credit(60),
            make_credit(500, "PP"),
            make_credit(500, periodseq=2),
            make_credit(20, positionseq=2),
        ],
        liquidaciones=[
            {
                "iddoc": 40,
                "tipo": "RECIBO",
                "periodseq": 2,
                "positionname": "A",
                "concepto": "COM_CREDITO",
            },
            {"iddoc": 7, "tipo": "DETALLE_FACTURA"},
            *make_payment_rows(1, 1, "COM_CREDITO", 100) * 2,
            *make_payment_rows(2, 1, "OTROS", 5),
            *make_payment_rows(3, 2, "COM_CREDITO", 20),
            *make_payment_rows(4, 2, "SIN_PAGO", 1),
            *make_payment_rows(5, 3, "COM_CREDITO", 1),
            *make_payment_rows(6, 2, "OTROS", 1, "D_SP_Ajustes_Manuales"),
            *make_payment_rows(7, 2, "SERVICIOS", 1, periodseq=2),
        ],
    )


def test_settlement_creates_numbered_items_and_invoices_from_payments(
    spark, open_period, out, published
):
    assert values(
        queries.settle_open_period(spark, open_period, out),
        "tipo",
        "iddoc",
        "idlinea",
        "importe",
    ) == [
        ("DETALLE_FACTURA", 8, 1, 100),
        ("DETALLE_FACTURA", 8, 2, 5),
        ("DETALLE_FACTURA", 9, 1, 20),
        ("DETALLE_RECIBO", 41, 1, 30),
        ("DETALLE_RECIBO", 41, 2, 60),
        ("DETALLE_RECIBO", 41, 3, 10),
        ("DETALLE_RECIBO", 42, 1, 5),
        ("DETALLE_RECIBO", 43, 1, 20),
        ("FACTURA", 8, None, 105),
        ("FACTURA", 9, None, 20),
        ("RECIBO", 41, None, 100),
        ("RECIBO", 42, None, 5),
        ("RECIBO", 43, None, 20),
    ]
    unsettled_reasons = values(published(queries.UNSETTLED), "iddoc", "obstacle")
    assert unsettled_reasons == [
        (4, "NOT_TO_BE_PAID"),
        (5, "UNKNOWN_AGENT"),
        (6, "NO_DEPOSIT"),
    ]


def test_single_agent_can_be_settled_before_others(spark, open_period, out):
    def settle_and_get_invoices(**options):
        issued_df = queries.settle_open_period(spark, open_period, out, **options)
        return values(filter_by_kind(issued_df, "FACTURA"), "iddoc", "positionname")

    assert settle_and_get_invoices(position="B") == [(8, "B")]
    assert settle_and_get_invoices() == [(9, "A")]


def test_settlement_requires_pay_run(spark, open_period, out, published):
    assert queries.settle_open_period(
        spark, open_period, out, month=SEPTEMBER
    ).isEmpty()
    assert values(published(queries.UNSETTLED), "iddoc", "obstacle") == [
        (7, "NO_PAY_RUN")
    ]


def test_provisional_settlement_filters_by_month(spark, open_period):
    # September's only payment appears twice because the join fans out on a duplicate agent row.
    assert values(
        queries.provisional_settlement(spark, open_period, months=[SEPTEMBER]), "iddoc"
    ) == [7, 7]


def test_skewed_payment_key_is_distributed_across_partitions(spark, tables, settings):
    uniform_rows = [
        row
        for number in range(1, 40_001)
        for row in make_payment_rows(number, number % 500, "OTROS", 1)
    ]
    header, deposit = make_payment_rows(0, 1, "OTROS", 1)
    data_dir = tables(
        modificar_mediador=[{}] * 500,
        liquidaciones=[*uniform_rows, header, *[deposit] * 20_500],
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    partition_sizes = values(
        queries.provisional_settlement(spark, data_dir)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 60_500 and max(partition_sizes) < 12_000


def test_issued_documents_reconcile_on_dirty_data(spark, scrambled):
    issued_df = queries.settle_open_period(spark, scrambled)
    existing_df = BackOffice(spark, scrambled).documents
    totals = dict(issued_df.groupBy("tipo").agg(F.sum("importe")).collect())
    separately_invoiced_total = sum(
        values(issued_df.where("estado = 'FACTURADO_APARTE'"), "importe")
    )
    assert (
        totals["RECIBO"]
        == totals["DETALLE_RECIBO"]
        == totals["FACTURA"] + separately_invoiced_total
    )
    assert totals["FACTURA"] == totals["DETALLE_FACTURA"]
    for kind in ("RECIBO", "FACTURA"):
        header_totals = dict(
            values(filter_by_kind(issued_df, kind), "iddoc", "importe")
        )
        line_totals = dict(
            filter_by_kind(issued_df, f"DETALLE_{kind}")
            .groupBy("iddoc")
            .agg(F.sum("importe"))
            .collect()
        )
        assert header_totals == {
            number: line_totals.get(number, 0) for number in header_totals
        }
        first_number = (
            max(values(filter_by_kind(existing_df, kind, f"DETALLE_{kind}"), "iddoc"))
            + 1
        )
        assert list(header_totals) == list(
            range(first_number, first_number + len(header_totals))
        )


def test_rollback_deletes_items_and_lines_but_keeps_other_documents_with_same_number(
    spark, tables, out, published
):
    cutoff = datetime(2024, 11, 1)
    data_dir = tables(
        catalogo=CATALOG,
        liquidaciones=[
            {
                "iddoc": 1,
                "tipo": "RECIBO",
                "periodseq": 1,
                "createdate": datetime(2024, 11, 2),
            },
            {"iddoc": 2, "tipo": "RECIBO", "periodseq": 1, "createdate": cutoff},
            *(
                {"iddoc": 1, "tipo": kind}
                for kind in ("DETALLE_RECIBO", "FACTURA", "PAGO")
            ),
        ],
    )
    queries.rollback_settlement(spark, data_dir, out, month=OCTOBER, cutoff=cutoff)
    assert values(published("liquidaciones"), "tipo", "iddoc") == [
        ("FACTURA", 1),
        ("PAGO", 1),
        ("RECIBO", 2),
    ]
    assert to_multiset(published("liquidaciones_bkp_20241105")) == to_multiset(
        BackOffice(spark, data_dir).documents
    )


def test_rollback_rewrites_only_rows_from_its_settlement_run(
    spark, open_period, out, published
):
    issued_df = queries.settle_open_period(spark, open_period, out)
    invoices_df = filter_by_kind(issued_df, "FACTURA", "DETALLE_FACTURA")
    expected_rows_written = (
        count_rows_written(out, "liquidaciones") + invoices_df.count()
    )
    for _ in range(2):
        queries.rollback_settlement(
            spark, open_period, out, month=OCTOBER, cutoff=datetime(2024, 11, 1)
        )
        assert to_multiset(published("liquidaciones")) == to_multiset(
            BackOffice(spark, open_period).documents
        ) + to_multiset(invoices_df)
        assert (
            count_rows_written(out, "liquidaciones") == expected_rows_written
            and published(queries.SETTLED_PAYMENTS_TABLE).isEmpty()
        )


def test_reextracting_period_overwrites_only_its_postings(
    spark, tables, out, published
):
    initial_data_dir = tables(
        catalogo=CATALOG,
        cs_credit=[make_credit(1, "PP"), make_credit(2, "PP", periodseq=2)],
    )
    queries.accounting_extract(spark, initial_data_dir, out)
    updated_data_dir = tables(
        catalogo=CATALOG,
        cs_credit=[
            make_credit(30, "PP"),
            make_credit(-10, "AN"),
            make_credit(99, periodseq=2),
        ],
    )
    queries.accounting_extract(spark, updated_data_dir, out, months=[OCTOBER])
    assert values(
        published(queries.LEDGER_TABLE), "periodseq", "uso", "debe", "haber"
    ) == [
        (1, "DEVENGADO", 0, 20),
        (1, "GASTO", 20, 0),
        (2, "DEVENGADO", 0, 2),
        (2, "GASTO", 2, 0),
    ]


def test_reextracting_day_overwrites_its_postings_across_periods(
    spark, tables, out, published
):
    def write_tables(*credits: tuple) -> str:
        return tables(
            catalogo=CATALOG,
            cs_salestransaction=[
                {"compensationdate": datetime(2024, 10, day, 23)} for day in (1, 2)
            ],
            cs_credit=[
                make_credit(amount, "PP", salestransactionseq=day, periodseq=seq)
                for day, seq, amount in credits
            ],
        )

    queries.accounting_extract(
        spark, write_tables((1, 2, 10), (2, 1, 20), (None, 1, 30)), out
    )
    extracted_df = queries.accounting_extract(
        spark, write_tables((1, 1, 11), (2, 1, 99)), out, day=date(2024, 10, 1)
    )
    assert values(extracted_df, "uso", "debe", "haber") == [
        ("DEVENGADO", 0, 11),
        ("GASTO", 11, 0),
    ]
    assert values(
        published(queries.LEDGER_TABLE).where("uso = 'GASTO'"), "periodseq", "debe"
    ) == [(1, 11), (1, 20), (1, 30)]


def test_commission_is_expensed_once_and_settlement_clears_payable_balance(
    spark, tables
):
    lifecycles = {
        "settled": ["PP", "CB"],
        "annulled": ["PP", "AN"],
        "returned": ["PP", "CB", "DV"],
        "unissued": ["CB"],
    }
    events = [(name, state) for name, states in lifecycles.items() for state in states]
    chart_of_accounts = [
        ("GASTO", "061", OPEN_END_DATE),
        ("GASTO", "060", date(2022, 1, 1)),
        *(("EXIGIBLE", n, OPEN_END_DATE) for n in "12"),
    ]
    account_key = {"sociedad": "S1", "concepto": "COM_CREDITO"}
    credits = [
        make_credit(
            -100 if state in ("AN", "DV") else 100,
            state,
            salestransactionseq=n,
            periodseq=1 + (state == "PP"),
        )
        for n, (_, state) in enumerate(events, 1)
    ]
    subsidies = [
        {"name": "CD_SP_Subvenciones_Fijas", "value": Decimal(7), "positionseq": agent}
        for agent in (1, 2)
    ]
    settlement_rows = [
        {"iddoc": 1, "tipo": "RECIBO", "periodseq": 1, **account_key},
        {"iddoc": 1, "tipo": "DETALLE_RECIBO", "productid": "settled", "importe": 100},
        {
            "iddoc": 2,
            "tipo": "RECIBO",
            "periodseq": 1,
            **account_key,
            "concepto": "OTROS",
        },
        {"iddoc": 2, "tipo": "DETALLE_RECIBO", "importe": 7},
    ]
    data_dir = tables(
        catalogo=[*CATALOG, {"tipo": "COMPANY", "name": "S1", "idpais": 116}],
        modificar_mediador=[{"cod_pais": 116}],
        cuentas_contables=[
            {**account_key, "uso": usage, "cuenta": number, "removedate": end_date}
            for usage, number, end_date in chart_of_accounts
        ],
        cs_salestransaction=[{"productid": name} for name, _ in events],
        cs_credit=credits + subsidies,
        liquidaciones=settlement_rows * 2,
    )
    september_df, october_df = (
        queries.accounting_extract(spark, data_dir, months=[month])
        for month in (SEPTEMBER, OCTOBER)
    )
    postings_by_account = september_df.union(october_df).groupBy(
        "productid", "sociedad", "uso", "cuenta", "account_status"
    )
    assert values(
        postings_by_account.agg(F.expr("sum(debe - haber) AS net")).where("net <> 0")
    ) == [
        (None, None, "EXIGIBLE", None, "NO_COMPANY", -7),
        (None, None, "GASTO", None, "NO_COMPANY", 7),
        (None, "S1", "GASTO", None, "NO_ACCOUNT", 7),
        (None, "S1", "LIQUIDADO", None, "NO_ACCOUNT", -7),
        ("returned", "S1", "DEVENGADO", None, "NO_ACCOUNT", -100),
        ("returned", "S1", "GASTO", "061", "OK", 100),
        ("settled", "S1", "GASTO", "061", "OK", 100),
        ("settled", "S1", "LIQUIDADO", None, "NO_ACCOUNT", -100),
        ("unissued", "S1", "DEVENGADO", None, "NO_ACCOUNT", 100),
        ("unissued", "S1", "EXIGIBLE", None, "AMBIGUOUS", -100),
    ]


def test_run_id_limits_settlement_to_that_runs_period_and_payments(
    spark, tables, out, published
):
    def make_date_fields(day: int) -> dict:
        return {"periodseq": 2, "createdate": datetime(2024, 10, day, 12)}

    data_dir = tables(
        catalogo=CATALOG,
        registro_procesos=[
            {**PAY_RUN, "periodseq": 2, "fecha_hora": datetime(2024, 10, day)}
            for day in (1, 3)
        ],
        modificar_mediador=[{"positionname": "A"}],
        liquidaciones=[
            *make_payment_rows(1, 1, "OTROS", 10, **make_date_fields(1)),
            *make_payment_rows(2, 1, "OTROS", 20, **make_date_fields(3)),
        ],
    )
    items_df = filter_by_kind(
        queries.settle_open_period(spark, data_dir, out, run_id=1), "RECIBO"
    )
    assert values(items_df, "periodseq", "importe", "genericattribute1") == [
        (2, 10, "1")
    ]
    assert values(published(queries.UNSETTLED), "iddoc", "obstacle") == [
        (2, "LATER_PAY_RUN")
    ]
    with pytest.raises(LookupError, match="no pay run"):
        queries.settle_open_period(spark, data_dir, out, run_id=3)


def test_manually_invoiced_agent_gets_items_but_no_duplicate_invoice(
    spark, tables, out, published
):
    data_dir = tables(
        catalogo=CATALOG,
        registro_procesos=[PAY_RUN],
        registro_facturas=[
            {"periodseq": 1, "positionname": "A"},
            {"periodseq": 2, "positionname": "B"},
        ],
        modificar_mediador=[{"positionname": "A"}, {"positionname": "B"}],
        liquidaciones=[
            *make_payment_rows(1, 1, "OTROS", 100),
            *make_payment_rows(2, 2, "OTROS", 20),
        ],
    )
    headers_df = filter_by_kind(
        queries.settle_open_period(spark, data_dir, out), "RECIBO", "FACTURA"
    )
    states = values(headers_df, "tipo", "positionname", "estado")
    assert states == [
        ("FACTURA", "B", None),
        ("RECIBO", "A", "FACTURADO_APARTE"),
        ("RECIBO", "B", "FACTURADO"),
    ]
    assert values(published("registro_facturas")) == [
        (None, 1, "A"),
        (None, 2, "B"),
        (1, 1, "B"),
    ]


def test_items_keep_booking_date_until_backdated_or_rolled_back(
    spark, open_period, out, published
):
    def backdate_items(dates: dict) -> list:
        items_df = queries.backdate_settlement(spark, open_period, out, dates=dates)
        return values(items_df, "iddoc", "fecha_alta", "backdated")

    september_end = date(2024, 9, 30)
    october_end = date(2024, 10, 31)
    issue_date = date(2024, 11, 5)
    assert backdate_items({40: september_end, 7: october_end}) == [
        (40, september_end, True)
    ]
    queries.settle_open_period(spark, open_period, out)
    expected = [
        (40, september_end, False),
        (41, issue_date, False),
        (42, october_end, True),
        (43, issue_date, False),
    ]
    assert backdate_items({42: october_end}) == expected
    rows_written_before = count_rows_written(out, BOOKED_ITEMS_TABLE)
    assert (
        backdate_items({42: october_end}) == expected
        and count_rows_written(out, BOOKED_ITEMS_TABLE) == rows_written_before
    )
    assert to_multiset(published(BOOKED_ITEMS_TABLE).drop("fecha_alta")) == to_multiset(
        filter_by_kind(published("liquidaciones"), "RECIBO")
    )

    queries.rollback_settlement(
        spark, open_period, out, month=OCTOBER, cutoff=datetime(2024, 11, 1)
    )
    assert backdate_items({40: october_end}) == [(40, october_end, True)]


def test_held_payments_are_settled_later_in_their_own_currency(
    spark, tables, out, published
):
    payment_rows = [
        *make_payment_rows(1, 1, "COM_CREDITO", 100),
        *make_payment_rows(2, 1, "COM_CREDITO", 70, unittypeforvalue=8),
    ]
    payment_rows += [
        *make_payment_rows(3, 1, "COM_CREDITO", 5, unittypeforvalue=7),
        *make_payment_rows(4, 2, "SIN_PAGO", 1),
    ]

    def settle_and_get_lines(*currencies: dict, **options) -> list:
        data_dir = tables(
            catalogo=[*CATALOG, *currencies],
            registro_procesos=[PAY_RUN],
            modificar_mediador=[{"positionname": "A"}, {"positionname": "B"}],
            cs_credit=[make_credit(100), make_credit(70, unittypeforvalue=8)],
            liquidaciones=payment_rows,
        )
        issued_df = queries.settle_open_period(spark, data_dir, out, **options)
        return values(filter_by_kind(issued_df, "DETALLE_RECIBO"), "iddoc", "importe")

    assert settle_and_get_lines() == [(1, 100)]
    assert values(published(queries.UNSETTLED), "iddoc") == [2, 3, 4]
    new_currencies = [
        {"seq": 8, "tipo": "UNITTYPE", "name": "USD"},
        {"seq": 7, "tipo": "UNITTYPE", "name": "EUR"},
    ]
    assert settle_and_get_lines(*new_currencies, position="A") == [(2, 5), (3, 70)]
    assert values(published(queries.SETTLED_PAYMENTS_TABLE), "iddoc", "item") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert values(published(queries.UNSETTLED), "iddoc", "obstacle") == [
        (4, "NOT_TO_BE_PAID")
    ]


def test_invoice_retained_after_rollback_is_reused_or_reported_as_mismatch(
    spark, tables, out, published
):
    data_dir = tables(
        catalogo=CATALOG,
        registro_procesos=[PAY_RUN],
        modificar_mediador=[{"positionname": "A"}, {"positionname": "B"}],
        liquidaciones=[
            *make_payment_rows(1, 1, "OTROS", 100),
            *make_payment_rows(2, 2, "OTROS", 20),
        ],
    )
    queries.settle_open_period(spark, data_dir, out)
    queries.rollback_settlement(
        spark, data_dir, out, month=OCTOBER, cutoff=datetime(2024, 11, 1)
    )
    late_payment_df = BackOffice(
        spark, tables(liquidaciones=make_payment_rows(3, 2, "OTROS", 1))
    ).documents
    Warehouse(spark, out).publish(append("liquidaciones", late_payment_df))
    queries.settle_open_period(spark, data_dir, out)
    headers = values(
        filter_by_kind(published("liquidaciones"), "RECIBO", "FACTURA"),
        "tipo",
        "positionname",
        "importe",
    )
    assert headers == [
        ("FACTURA", "A", 100),
        ("FACTURA", "B", 20),
        ("RECIBO", "A", 100),
    ]
    assert values(published(queries.UNSETTLED), "iddoc", "obstacle") == [
        (2, "INVOICE_DIFFERS"),
        (3, "INVOICE_DIFFERS"),
    ]
