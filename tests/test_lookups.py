"""Tests for every lookup status and date boundary, using hand-built rows."""

from datetime import date, datetime

import pytest

from corretaje.codes import OPEN_END_DATE
from corretaje.functions.dates import Month
from corretaje.plans.organisation import queries as organisation
from corretaje.plans.organisation.resolving import (
    AGENCY_MANAGER_TITLE,
    COLLECTOR_TITLE,
    OUTLET_TITLE,
    TERRITORIAL_HIERARCHY,
)
from corretaje.plans.staging import queries as staging
from tests.building import make_feed_line, make_period, values

LONG_AGO = date(2000, 1, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)


def make_lookup_request(day: int = 20240301, **fields) -> dict:
    return make_feed_line("TXN", fecha=day, fecha_jerarquia=day, **fields)


def position(name: str, title: str = "TTL_AG", **overrides) -> dict:
    return {
        "name": name,
        "titlename": title,
        "genericattribute1": name,
        "genericdate6": LONG_AGO,
        **overrides,
    }


@pytest.fixture
def collectors(tables) -> str:
    return tables(
        lineas_fichero=[
            make_lookup_request(codigo=code)
            for code in ("one", "none", "two", "seller", "nobody")
        ],
        cs_position=[
            position("boss"),
            *(
                position(name, COLLECTOR_TITLE, payeeseq=payee)
                for payee, name in enumerate(["none", "one", "two"])
            ),
            position("seller", payeeseq=1, managerseq=1, effectivestartdate=MARCH),
            position("retired", payeeseq=0, genericdate5=APRIL),
            position("ended", payeeseq=0, effectiveenddate=MARCH),
            *(position(name, payeeseq=2) for name in "xy"),
        ],
    )


def test_collector_redirect_requires_exactly_one_open_selling_position(
    spark, collectors
):
    assert values(
        organisation.collector_redirect(spark, collectors),
        "id",
        "status",
        "positionname",
        "manager1",
    ) == [
        (1, "OK", "seller", "boss"),
        (2, "NOT_FOUND", "none", None),
        (3, "AMBIGUOUS", "two", None),
    ]


def test_resolve_position_follows_collector_redirect(spark, collectors):
    assert values(
        organisation.resolve_position(spark, collectors),
        "id",
        "status",
        "positionname",
        "redirected",
    ) == [
        (1, "OK", "seller", True),
        (2, "NOT_FOUND", "none", False),
        (3, "AMBIGUOUS", "two", False),
        (4, "OK", "seller", False),
        (5, "NOT_FOUND", None, False),
    ]


def test_resolve_broker_requires_outlet_relation_and_child_effective_on_same_date(
    spark, tables
):
    relation = {
        "relationtype": TERRITORIAL_HIERARCHY,
        "childpositionname": "broker",
        "removedate": OPEN_END_DATE,
    }
    days = [
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 1),
        datetime(2024, 3, 31),
        datetime(2024, 4, 1),
    ]
    assignments = [{"positionname": name} for name in ("shop", "shop", "broker")]
    data_dir = tables(
        cs_salestransaction=[
            {"compensationdate": day, "assignments": assignments} for day in days
        ],
        cs_position=[
            position(
                "shop",
                OUTLET_TITLE,
                relations=[
                    {**relation, "effectivestartdate": MARCH, "effectiveenddate": APRIL}
                ],
            ),
            position("broker"),
            position("broker", effectivestartdate=date(2024, 3, 31)),
        ],
    )
    assert values(organisation.resolve_broker(spark, data_dir)) == [
        (1, "shop", "NOT_FOUND", None),
        (2, "shop", "OK", "broker"),
        (3, "shop", "AMBIGUOUS", None),
        (4, "shop", "NOT_FOUND", None),
    ]


def test_resolve_product_matches_on_prefix_attributes_and_date(spark, tables):
    data_dir = tables(
        lineas_fichero=[
            make_lookup_request(ramo="11"),
            make_lookup_request(),
            make_lookup_request(20240401, ramo="11"),
            make_lookup_request(ramo="11", confon="A"),
        ],
        catalogo=[
            {
                "tipo": "PRODUCT",
                "codigo": "11_01",
                "effectivestartdate": MARCH,
                "effectiveenddate": APRIL,
            },
            {"tipo": "PRODUCT", "codigo": "11_02", "removedate": MARCH},
            {"tipo": "PRODUCT", "codigo": "11_03", "genericattribute1": "a"},
            {"tipo": "PRODUCT", "codigo": "12_01", "genericattribute2": ""},
        ],
    )
    assert values(staging.resolve_product(spark, data_dir)) == [
        (1, "OK", 1, "11_01"),
        (2, "AMBIGUOUS", 2, None),
        (3, "NOT_FOUND", 0, None),
        (4, "NOT_FOUND", 0, None),
    ]


def test_unresolved_dimension_does_not_null_other_dimensions(spark, tables):
    data_dir = tables(
        lineas_fichero=[
            make_lookup_request(20240331, unidad="Net", moneda=name)
            for name in ("EUR", "eur", "USD")
        ],
        catalogo=[
            make_period(1, Month(2024, 3), calendarseq=2),
            {"tipo": "CALENDAR", "name": "Main"},
            {"tipo": "BUSINESSUNIT", "name": "Net", "mask": 8},
            *({"tipo": "UNITTYPE", "name": name} for name in ("EUR", "USD", "USD")),
        ],
    )
    assert values(
        staging.resolve_dimensions(spark, data_dir),
        "id",
        "status",
        "calendario",
        "mask",
        "unittypeseq",
    ) == [
        (1, "OK", "Main", 8, 4),
        (2, "NOT_FOUND", "Main", 8, None),
        (3, "AMBIGUOUS", "Main", 8, None),
    ]


def test_resolve_business_unit_requires_exact_mask_match(spark, tables):
    data_dir = tables(
        lineas_fichero=[make_lookup_request(codigo=code) for code in "1324"],
        cs_position=[
            *(position(str(mask), businessunitmap=mask) for mask in (1, 2, 3)),
            position("4", "TTLS_STAFF"),
        ],
        catalogo=[
            {"tipo": "BUSINESSUNIT", "name": "Net", "mask": mask} for mask in (1, 2, 2)
        ],
    )
    actual = values(
        organisation.resolve_business_unit(spark, data_dir),
        "id",
        "status",
        "businessunit",
    )
    assert actual == [
        (1, "OK", "Net"),
        (2, "OK", None),
        (3, "AMBIGUOUS", None),
        (4, "NOT_FOUND", None),
    ]


def test_fallback_managers_keeps_title_when_requested_manager_is_not_found(
    spark, tables
):
    requests = [("Net", "agency"), ("Net", ""), ("Net", "NULL"), ("Other", "agency")]
    data_dir = tables(
        lineas_fichero=[
            make_lookup_request(unidad=unit, cod_agencia=code, cod_sociedad="NULL")
            for unit, code in requests
        ],
        cs_position=[position("agency", AGENCY_MANAGER_TITLE)],
        catalogo=[{"tipo": "BUSINESSUNIT", "name": "Net", "mask": 1}],
    )
    assert values(
        organisation.fallback_managers(spark, data_dir),
        "id",
        "status",
        "manager2",
        "title2",
    ) == [
        (1, "OK", "agency", AGENCY_MANAGER_TITLE),
        (2, "ERROR", None, AGENCY_MANAGER_TITLE),
        (3, "OK", None, None),
        (4, "SKIPPED", None, None),
    ]


def test_gaps_and_overlaps_are_reported_as_maximal_intervals(spark, tables):
    intervals = [(1, 3), (3, 5), (7, 12), (8, 11), (9, 10), (20, 20)]
    versions = [
        position(
            "A",
            effectivestartdate=date(2024, 1, start),
            effectiveenddate=date(2024, 1, end),
        )
        for start, end in intervals
    ]
    data_dir = tables(cs_position=[*versions, position("A", removedate=MARCH)])
    assert values(organisation.version_timeline_audit(spark, data_dir)) == [
        ("POSITION", "A", "", date(2024, 1, 5), date(2024, 1, 7), "GAP", 0),
        ("POSITION", "A", "", date(2024, 1, 8), date(2024, 1, 11), "OVERLAP", 3),
    ]
    assert values(
        organisation.organisation_as_of(spark, data_dir, as_of=date(2024, 1, 3)),
        "positionseq",
    ) == [2]
