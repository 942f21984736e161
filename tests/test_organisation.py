from datetime import date

import pytest

from corretaje.plans.organisation import queries
from tests.building import make_feed_line, values

ROLE = {"titlename": "TTL_AG", "genericdate6": date(2020, 1, 1)}


@pytest.mark.parametrize(
    "query", [queries.position_by_code, queries.position_by_tax_id]
)
def test_manager_chain_stops_at_null_role_end_date_unless_open_ended_allowed(
    spark, tables, query
):
    data_dir = tables(
        lineas_fichero=[
            make_feed_line(
                "TXN", fecha=20240101, fecha_jerarquia=20240101, codigo="C1", nif="N1"
            )
        ],
        cs_position=[
            {
                "name": "agent",
                "genericattribute1": "C1",
                "nif": "N1",
                "managerseq": 2,
                **ROLE,
            },
            {"name": "open", "managerseq": 3, **ROLE},
            {"name": "dated", "genericdate5": date(2030, 1, 1), **ROLE},
        ],
    )
    columns = ["status", "positionname", "manager1", "manager2", "manager3"]
    assert values(query(spark, data_dir), *columns) == [
        ("OK", "agent", None, None, None)
    ]
    assert values(query(spark, data_dir, open_ended_managers=True), *columns) == [
        ("OK", "agent", "open", "dated", None)
    ]


def test_audits_publish_counts(spark, tables, out, published):
    # These tax IDs and bank accounts are synthetic.
    data_dir = tables(
        modificar_mediador=[
            {"num_identificacion": "A12345674", "iban": "ES0600000000000000000010"},
            {},
        ],
        cartera=[
            {"nif_tomador": tax_id}
            for tax_id in ("12345678Z", "12345678Z", "X1234567L", "A12345675")
        ],
    )
    queries.audit_personal_ids(spark, data_dir, out)
    queries.audit_company_ids(spark, data_dir, out)
    accounts_df = queries.audit_bank_accounts(spark, data_dir, out)
    assert values(accounts_df, "valid", "valid_legacy") == [
        (False, False),
        (True, False),
    ]
    assert values(published("personal_id_counts")) == [
        ("AGENT", "NULL", 1),
        ("HOLDER", "OK", 3),
    ]
    assert values(published("company_id_counts")) == [
        ("AGENT", "OK", 1),
        ("HOLDER", "CHECK", 1),
    ]
    assert values(published("bank_account_counts")) == [("NULL", 1), ("OK", 1)]
