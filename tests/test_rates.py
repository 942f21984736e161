from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from corretaje.plans.rates import queries
from corretaje.sources.schemas import SchemaError
from tests.building import values

DAY = date(2024, 6, 1)


def make_coverage(policy: int, product: str | None = None, **overrides) -> dict:
    agent_fields = {"cod_mediador": "0001", "cod_subclave": "0000"}
    return {
        "idmodalidad": 215,
        "num_poliza": policy,
        "idproduct": product,
        "fecha_efecto": DAY,
        **agent_fields,
        **overrides,
    }


def make_rate_plan(product: str, rate: str | None, **overrides) -> dict:
    return {
        "positionname": "0001-0000",
        "idproduct": product,
        "p_emision": rate and Decimal(rate),
        **overrides,
    }


def test_commission_rate_resolves_from_each_tier(spark, tables):
    data_dir = tables(
        cartera=[
            make_coverage(1, "215NG", p_especial_emision=Decimal(0)),
            *(
                make_coverage(policy, product)
                for policy, product in enumerate(["215NG", "215XX", "999NG", "none"], 2)
            ),
        ],
        plan_comisionamiento=[
            make_rate_plan("215NG", "0.9"),
            make_rate_plan("215NG", "0.2", effectivestartdate=date(2024, 1, 1)),
            make_rate_plan(
                "215NG",
                "0.8",
                effectivestartdate=date(2024, 2, 1),
                effectiveenddate=DAY,
            ),
            make_rate_plan("215NG", None, effectivestartdate=date(2024, 3, 1)),
            make_rate_plan("215", "0.3", effectivestartdate=DAY),
        ],
        catalogo=[{"tipo": "TARIFF", "codigo": "999NG", "p_emision": Decimal("0.4")}],
    )
    assert values(
        queries.commission_rate(spark, data_dir),
        "num_poliza",
        "rate_emision",
        "source_emision",
    ) == [
        (1, 0, "SPECIAL"),
        (2, Decimal("0.2"), "PLAN"),
        (3, Decimal("0.3"), "PLAN"),
        (4, Decimal("0.4"), "DEFAULT"),
        (5, None, "NONE"),
    ]


def test_special_rates_keep_clear_or_set_end_date_and_quarantine_invalid_lines(
    spark, tables, out, published
):
    raw_lines = [
        "215;1;0001;0000;0.1;;;",
        "215;1;0001;0000;0.10;;20240101;",
        "215;2;0001;0000;0.1;;",
        "215;3;0001;0000;0.1;;;20250101",
        "215;4;0001;0000;0.1;;;",
        "215;4;0001;0000;0.2;;;",
        "215;four;0001;0000;0.1;;;",
    ]
    data_dir = tables(
        cartera=[make_coverage(policy, fecha_fin=DAY) for policy in range(1, 5)],
        lineas_fichero=[{"tipo": "COMESP", "linea": line} for line in raw_lines],
    )
    assert values(
        queries.apply_special_rates(spark, data_dir, out),
        "num_poliza",
        "fecha_fin",
        "updated",
    ) == [
        (1, DAY, True),
        (2, None, True),
        (3, date(2025, 1, 1), True),
        (4, DAY, False),
    ]
    assert values(published(queries.RATE_QUARANTINE_TABLE), "line_id", "reason") == [
        (5, "CONFLICTING_LINES"),
        (6, "CONFLICTING_LINES"),
        (7, "INCOMPLETE_KEY"),
    ]


def test_copy_rate_plan_inserts_only_rows_missing_from_target(spark, tables, out):
    target_plan = make_rate_plan("215", "0.1", positionname="0002-0000")
    data_dir = tables(
        plan_comisionamiento=[
            make_rate_plan("215", "0.1"),
            make_rate_plan("091", None),
            make_rate_plan("091", None),
            target_plan,
        ]
    )

    def run_copy():
        copied_df = queries.copy_rate_plan(
            spark, data_dir, out, source="0001-0000", target="0002-0000"
        )
        return values(copied_df, "positionname", "idproduct", "modif_source")

    assert run_copy() == [("0002-0000", "091", "COPIA")]
    assert run_copy() == []


def test_commission_rate_uses_latest_start_date_among_many_overlapping_intervals(
    spark, tables
):
    rng, base_date = Random(1), date(1965, 1, 1)
    start_offsets = [rng.randrange(4000) for _ in range(3000)]
    intervals = [
        (start, start + rng.choice([0, 1, 1, 2, 3, 8, 70]), Decimal(rng.randrange(99)))
        for start in start_offsets
    ]
    intervals.append((1000, 3000, Decimal(1)))
    data_dir = tables(
        cartera=[
            make_coverage(day, "215NG", fecha_efecto=base_date + timedelta(day))
            for day in range(-1, 4100)
        ],
        plan_comisionamiento=[
            make_rate_plan(
                "215",
                str(rate),
                effectivestartdate=base_date + timedelta(start),
                effectiveenddate=base_date + timedelta(end),
            )
            for start, end, rate in intervals
        ],
    )
    assert values(
        queries.commission_rate(spark, data_dir), "num_poliza", "rate_emision"
    ) == [
        (
            day,
            max(
                ((start, rate) for start, end, rate in intervals if start <= day < end),
                default=[None],
            )[-1],
        )
        for day in range(-1, 4100)
    ]


def test_audit_compares_applied_rates_with_each_tier(spark, tables):
    def make_transaction(policy: str, product: str) -> dict:
        sale_fields = {
            "productid": product,
            "compensationdate": datetime(2024, 6, 1, 23),
        }
        return {
            "genericattribute1": policy,
            "genericnumber3": Decimal(1),
            **sale_fields,
        }

    applied_rates = ["0.05004", "0.20005", "0.4", "0.4", None, "0.1"]
    data_dir = tables(
        cs_salestransaction=[
            make_transaction("007", "215NG"),
            *(make_transaction("8", code) for code in ("215NG", "999NG", "x", "215NG")),
        ],
        cs_credit=[
            {"salestransactionseq": n, "genericnumber1": r and Decimal(r)}
            for n, r in enumerate(applied_rates, 1)
        ],
        modificar_mediador=[{"positionname": "0001-0000"}],
        cartera=[
            make_coverage(
                7, num_anualidad=1, num_fianza=0, p_especial_emision=Decimal("0.05")
            )
        ],
        plan_comisionamiento=[
            make_rate_plan("215", "0.2", effectivestartdate=DAY),
            make_rate_plan("999", "0.9", effectiveenddate=DAY),
        ],
        catalogo=[{"tipo": "TARIFF", "codigo": "999NG", "p_emision": Decimal("0.4")}],
    )
    assert values(
        queries.audit_applied_rates(spark, data_dir),
        "creditseq",
        "rate_source",
        "differs",
    ) == [
        (1, "SPECIAL", False),
        (2, "PLAN", True),
        (3, "DEFAULT", False),
        (4, "NONE", False),
        (5, "PLAN", False),
    ]


def test_rate_sheet_load_validates_schema_counts_overlaps_and_is_idempotent(
    spark, tables, out, published
):
    data_dir = tables(
        plan_comisionamiento=[
            *[make_rate_plan("215", "0.1")] * 2,
            make_rate_plan("215", "0.1", effectiveenddate=DAY),
        ]
    )
    sheet_rows = [
        ("0001-0000", code, None, DAY, date(2025, 1, 1), Decimal(1), None, "CREDITO")
        for code in ("215", "x")
    ]
    with pytest.raises(SchemaError):
        queries.load_rate_sheet(spark, data_dir, out, rows=spark.range(1), name="June")
    loaded_df = queries.load_rate_sheet(
        spark, data_dir, out, rows=sheet_rows, name="June"
    )
    actual = values(loaded_df, "added", "idproduct", "n_overlaps", "modif_source")
    assert actual == [
        *[(False, "215", None, None)] * 3,
        (True, "215", 2, "June"),
        (True, "x", 0, "June"),
    ]
    assert (
        values(
            queries.load_rate_sheet(spark, data_dir, out, rows=sheet_rows, name="June"),
            "added",
        )
        == [False] * 5
    )
    assert published("plan_comisionamiento").count() == 5
