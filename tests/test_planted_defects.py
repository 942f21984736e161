"""Verify that data quality checks detect injected defects without flagging similar valid rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from corretaje.defaults import AS_OF
from corretaje.functions.dates import Month
from tests.building import make_period, receipt, values

BEFORE = date(2024, 1, 1)
AFTER = date(2024, 11, 1)


def make_portfolio_row(
    policy: int, agent: str = "0001", subkey: str | None = "0000", **more
) -> dict:
    coverage_key = {
        "num_poliza": policy,
        "idproduct": "P",
        "idmodalidad": 215,
        "num_fianza": 0,
        "num_anualidad": 1,
    }
    validity_fields = {"fecha_efecto": BEFORE, "fecha_vencimiento": AFTER, "activo": 1}
    return {
        **coverage_key,
        **validity_fields,
        "cod_mediador": agent,
        "cod_subclave": subkey,
        **more,
    }


def make_document(kind: str, number: int, amount: int | None = None, **more) -> dict:
    return {"tipo": kind, "iddoc": number, "importe": amount, **more}


def test_detects_mismatch_between_header_and_line_totals(run):
    headers = [make_document("RECIBO", number, 10) for number in (1, 2, 2, 3, 4)] + [
        make_document("FACTURA", 1, 10)
    ]
    lines = [
        make_document("DETALLE_RECIBO", *line)
        for line in [(1, 5), (1, 5), (2, 10), (3, None)]
    ]
    result_df = run(
        "reconcile_totals",
        liquidaciones=[*headers, *lines, make_document("DETALLE_FACTURA", 1, 7)],
    )
    assert values(result_df, "tipo", "iddoc", "n_lines", "difference", "balanced") == [
        ("FACTURA", 1, 1, 3, False),
        ("RECIBO", 1, 2, 0, True),
        ("RECIBO", 2, 2, -10, False),
        ("RECIBO", 3, 1, None, False),
    ]


def test_detects_mismatch_between_credits_and_settlements(run):
    credit_rows = [(1, "CB"), (1, "PP"), (2, "CB"), (9, "CB")]
    settlement_rows = [
        ("A", 10, "COM_CREDITO"),
        ("A", 1, "OTROS"),
        ("B", 8, "COM_CAUCION"),
        ("C", 3, "COM_CREDITO"),
    ]
    result_df = run(
        "credits_vs_settlement",
        modificar_mediador=[{"positionname": name} for name in "AB"],
        cs_credit=[
            {
                "positionseq": n,
                "genericattribute9": s,
                "genericnumber3": Decimal("9.995"),
            }
            for n, s in credit_rows
        ],
        liquidaciones=[
            make_document(
                "RECIBO", 1, amount, periodseq=1, positionname=name, concepto=concept
            )
            for name, amount, concept in settlement_rows
        ],
    )
    actual = values(result_df, "positionname", "difference", "status")
    assert actual == [
        ("A", 0, "OK"),
        ("B", 2, "DIFFERENT"),
        ("C", -3, "UNEARNED"),
        ("UNKNOWN", 10, "UNSETTLED"),
    ]


def test_detects_missing_unsettled_and_double_settled_collections(run):
    collection_fields = {"linenumber": 1, "eventtypeid": "COBRO"}
    settlement_fields = {
        **collection_fields,
        "cod_operacion": "21500000001",
        "cod_aval": 0,
    }
    result_df = run(
        "collection_audit",
        movimiento_recibos=[*map(receipt, range(1, 7)), receipt(7, tipo_mvto="11")],
        cs_salestransaction=[
            {
                **collection_fields,
                "orderid": f"21500000001-0-{n}",
                "estado": "SIN MEDIADOR" if n == 1 else None,
            }
            for n in range(1, 6)
        ],
        cs_credit=[
            {"salestransactionseq": n, "genericnumber3": Decimal(4)} for n in (3, 4, 5)
        ],
        liquidaciones=[
            make_document("DETALLE_RECIBO", 1, 4, num_recibo=n, **settlement_fields)
            for n in (4, 4, 5)
        ],
    )
    statuses = [status for _, status in values(result_df, "num_recibo", "status")]
    assert statuses == [
        "DIRECT",
        "NO_CREDIT",
        "UNSETTLED",
        "DIFFERENT",
        "OK",
        "NO_TRANSACTION",
    ]


def test_returns_lines_of_invoices_created_after_cutoff(run):
    timestamps = [datetime(2024, 2, 8, 17), datetime(2024, 2, 8, 17, 0, 1), None]
    invoices = [
        make_document("FACTURA", number, createdate=timestamp)
        for number, timestamp in enumerate(timestamps)
    ] * 2
    lines = [make_document("DETALLE_FACTURA", number) for number in range(3)]
    assert values(
        run("recent_invoice_lines", liquidaciones=invoices + lines), "iddoc"
    ) == [1]


def test_detects_unknown_agents_on_policies_in_force(run):
    rows = [
        make_portfolio_row(1),
        make_portfolio_row(2, subkey=None),
        make_portfolio_row(3, "0000"),
        make_portfolio_row(4, "0004", fecha_vencimiento=AS_OF),
    ]
    rows += [make_portfolio_row(5, "0005", fecha_efecto=AS_OF)] * 2
    result_df = run(
        "unknown_agents",
        cartera=rows,
        modificar_mediador=[{"cod_mediador": "0001", "subclave": "0000"}],
    )
    assert values(result_df) == [("0001", None, 1), ("0005", "0000", 2)]


def test_detects_unknown_and_missing_positions(run):
    assignment_lists = [
        [{"positionname": name} for name in names]
        for names in (["A"], ["B", "B"], [], [None])
    ]
    transactions = [
        {"assignments": assignments} for assignments in [*assignment_lists, None]
    ]
    result_df = run(
        "unknown_positions",
        cs_salestransaction=transactions,
        modificar_mediador=[{"positionname": "A"}],
    )
    assert values(result_df) == [(None, 3), ("B", 1)]


def test_detects_renewals_without_portfolio_row(run):
    renewal = {"idtipo_mov": 2, "fecha_datos": date(2024, 2, 1)}
    movements = [{**renewal, "num_poliza": policy} for policy in (1, 2, 3)]
    movements += [
        {**movements[0], "ramo": "CAUCION", "num_aval_fianza": 9},
        {**movements[2], "fecha_datos": BEFORE},
    ]
    result_df = run(
        "orphan_renewals",
        movimiento_polizas=movements,
        cartera=[make_portfolio_row(1), make_portfolio_row(2, activo=None)],
    )
    actual = values(result_df, "ramo", "num_poliza", "reason")
    assert actual == [
        ("CAUCION", 1, "NO_ROW"),
        ("CREDITO", 2, "NULL_ACTIVO"),
        ("CREDITO", 3, "NO_ROW"),
    ]


def test_detects_duplicate_portfolio_rows_and_subkey_conflicts(run):
    rows = [
        make_portfolio_row(1),
        make_portfolio_row(1, activo=0),
        make_portfolio_row(1, "0002"),
        make_portfolio_row(2),
        make_portfolio_row(2, subkey="0001"),
    ]
    rows += [make_portfolio_row(3), make_portfolio_row(3, subkey="0001", activo=0)]
    assert values(
        run("duplicate_portfolio_rows", cartera=rows), "num_poliza", "n_same"
    ) == [(1, 1), (1, 2), (1, 2)]
    assert values(run("subkey_conflicts", cartera=rows), "num_poliza") == [2, 2]


def test_detects_non_principal_sole_agents_and_future_mediations(run):
    rows = [
        make_portfolio_row(policy, mediador_principal_cic=0, fecha_inicio=AFTER)
        for policy in (1, 2, 2)
    ]
    rows.append(make_portfolio_row(3, fecha_inicio=date(2024, 11, 2)))
    assert values(run("sole_agent_not_principal", cartera=rows), "num_poliza") == [1]
    assert values(run("future_mediations", cartera=rows), "num_poliza") == [3]


def test_surety_plan_end_date_is_inclusive(run):
    plan = {"ramo": "CAUCION", "idproduct": "091"}
    end_dates = {"0001-0000": AS_OF, "0002-0000": date(2024, 10, 30)}
    result_df = run(
        "agents_without_plan",
        modificar_mediador=[
            {"positionname": name, "cod_pais": 116}
            for name in [*end_dates, "0007-0000", "0003"]
        ],
        plan_comisionamiento=[
            {**plan, "positionname": name, "effectiveenddate": end_date}
            for name, end_date in end_dates.items()
        ],
    )
    assert values(result_df, "positionname", "hidden_by_null") == [("0002-0000", False)]


def test_forecast_extrapolates_linear_trend_and_treats_missing_months_as_zero(run):
    calendar = [
        make_period(x + 1, Month(2023 + x // 12, x % 12 + 1)) for x in range(23)
    ]
    linear_credits = [
        {"periodseq": x + 1, "genericnumber3": Decimal(5 + 2 * x)} for x in range(22)
    ]
    other_credits = [
        {"periodseq": 23, "genericnumber3": Decimal(999)},
        {"positionseq": 2, "genericnumber3": Decimal(253)},
    ]
    result_df = run(
        "commission_forecast",
        catalogo=calendar,
        cs_credit=linear_credits + other_credits,
    )
    actual = values(
        result_df, "positionseq", "n_months", "slope", "intercept", "forecast"
    )
    assert actual == [
        pytest.approx((1, 22, 2, 5, 49)),
        pytest.approx((2, 1, -3, 43, -23)),
    ]
