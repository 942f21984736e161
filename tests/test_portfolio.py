from datetime import date, datetime
from decimal import Decimal

import pytest

from corretaje.codes import OPEN_END_DATE
from corretaje.defaults import RUN_TIME
from corretaje.plans.operations.queries import changes_since_backup, snapshot_restore
from corretaje.plans.portfolio import queries
from corretaje.plans.receipts.queries import reprocess_receipts
from corretaje.plans.staging.queries import archive_transactions
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import SchemaError
from corretaje.sources.warehouse import Warehouse
from tests.building import to_multiset, make_feed_line, values

START, WRONG = date(2024, 1, 1), date(2024, 2, 1)
MISSING, MISDATED, CANCELLED, UNFED, FOREIGN, BOND = range(1, 7)


def make_receipt(policy: int, modality: str = "215", **more) -> dict:
    return {
        "cod_operacion": f"{modality}{policy:08d}000",
        "cod_aval": 0,
        "num_recibo": 1,
        "num_mvto": 1,
        "cod_riesgo": "RI",
        "tipo_mvto": "11",
        "num_periodo": 1,
        "idpais": 116,
        "fecha_datos": START,
        "fecha_efecto_anualidad": START,
        "importe_mvto_riesgo": Decimal(50),
        "estadoreg": "NO_CARTERA",
        **more,
    }


def make_coverage(policy: int, agent: str = "0001", share: int = 100, **more) -> dict:
    agent_fields = {
        "cod_mediador": agent,
        "cod_subclave": "0000",
        "p_intermediacion": Decimal(share),
        "activo": 1,
    }
    term_fields = {"num_anualidad": 1, "fecha_efecto": START, "fecha_inicio": START}
    return {"num_poliza": policy, "idpais": 116, **term_fields, **agent_fields, **more}


def make_movement(policy: int, **more) -> dict:
    agent_fields = {
        "idmediador": "2",
        "idsubclave": "0",
        "porc_intermediacion": Decimal(1),
    }
    return {
        "num_poliza": policy,
        "num_anualidad": 1,
        "fecha_efecto": START,
        "idpais": 116,
        **agent_fields,
        **more,
    }


@pytest.fixture
def broken(tables) -> str:
    """Create one unmatched receipt per failure cause, with each receipt ID equal to its policy number."""
    return tables(
        movimiento_recibos=[
            *(make_receipt(policy) for policy in range(MISSING, BOND)),
            make_receipt(BOND, "091"),
        ],
        cartera=[
            make_coverage(MISDATED, fecha_efecto=WRONG),
            make_coverage(CANCELLED, activo=0),
            make_coverage(FOREIGN, idpais=131),
        ],
        movimiento_polizas=[
            make_movement(MISSING),
            make_movement(MISSING, idmediador="9", createdate=datetime(2023, 1, 1)),
            make_movement(MISDATED),
        ],
    )


def test_diagnosis_reports_reason_for_each_unmatched_receipt(spark, broken):
    assert values(queries.diagnose_receipts(spark, broken), "id", "motivo") == [
        (MISSING, "No hay polizas para esa anualidad"),
        (MISDATED, "Fecha Efecto no coincide: 2024-02-01"),
        (CANCELLED, "Poliza anulada para anualidad 1"),
        (UNFED, "No hay polizas para esa anualidad"),
        (FOREIGN, "Pais Poliza no coincide con pais de Recibo 116"),
        (BOND, "No hay poliza/aval"),
    ]


def test_repair_requeues_resolved_receipts_and_can_be_rolled_back(
    spark, broken, out, published
):
    outcomes_df = queries.repair_and_requeue(spark, broken, out)
    assert values(outcomes_df.where("resolved"), "accion") == [
        "FIX_DATE",
        "INSERT_YEAR",
        "REACTIVATE",
    ]
    assert values(published(queries.REPROCESS_QUEUE_TABLE), "id") == [
        MISSING,
        MISDATED,
        CANCELLED,
    ]
    assert values(published(queries.REVIEW_TABLE), "id") == [UNFED, FOREIGN, BOND]
    columns = [
        "num_poliza",
        "fecha_efecto",
        "cod_mediador",
        "fecha_fin",
        "activo",
        "modif_user",
    ]
    assert values(published("cartera"), *columns) == [
        (MISSING, START, "0002", OPEN_END_DATE, 1, "MANUAL"),
        (MISDATED, START, "0002", OPEN_END_DATE, 1, "MANUAL"),
        (MISDATED, WRONG, "0001", None, 0, "MANUAL"),
        (CANCELLED, START, "0001", None, 1, "MANUAL"),
        (FOREIGN, START, "0001", None, 1, None),
    ]
    changes_df = changes_since_backup(
        spark, broken, out, table="cartera", day=RUN_TIME.date(), ignore=["modif_date"]
    )
    assert values(changes_df, "num_poliza") == [MISSING, MISDATED, MISDATED, CANCELLED]
    restored_df = snapshot_restore(
        spark, broken, out, table="cartera", day=RUN_TIME.date()
    )
    assert to_multiset(restored_df) == to_multiset(BackOffice(spark, broken).portfolio)


def test_sequential_repairs_match_combined_repair(
    spark, broken, out, published, tmp_path
):
    assert values(
        queries.repair_missing_year(spark, broken, out), "num_poliza", "receipt_ids"
    ) == [(MISSING, "1")]
    assert values(published(queries.WITHOUT_MOVEMENT_TABLE), "id") == [UNFED]
    queries.repair_effective_date(spark, broken, out)
    queries.repair_cancelled(spark, broken, out)
    assert values(published(queries.REPROCESS_QUEUE_TABLE), "id") == [
        MISSING,
        MISDATED,
        CANCELLED,
    ]

    combined_dir = str(tmp_path / "at_once")
    queries.repair_and_requeue(spark, broken, combined_dir)
    assert to_multiset(published("cartera")) == to_multiset(
        BackOffice(spark, broken, combined_dir).portfolio
    )


def test_diagnosis_excludes_reprocessed_receipts(spark, broken):
    queries.repair_and_requeue(spark, broken, out_dir=broken)
    outcomes_df = reprocess_receipts(
        spark,
        broken,
        out_dir=broken,
        ids=Warehouse(spark, broken).read(queries.REPROCESS_QUEUE_TABLE),
    )
    assert values(outcomes_df, "id", "estado", "orderid", "positionname", "cuota") == [
        (MISSING, "ENVIADA", "21500000001-0-1", "0002-0000", 1),
        (MISDATED, "ENVIADA", "21500000002-0-1", "0002-0000", 1),
        (CANCELLED, "ENVIADA", "21500000003-0-1", "0001-0000", 1),
    ]
    assert values(queries.diagnose_receipts(spark, broken), "id") == [
        UNFED,
        FOREIGN,
        BOND,
    ]
    assert values(
        BackOffice(spark, broken).transactions, "salestransactionseq", "value"
    ) == [(1, 50), (2, 50), (3, 50)]


def test_reprocessing_is_idempotent_per_id_list(spark, tables, out, published):
    data_dir = tables(
        movimiento_recibos=[make_receipt(1), make_receipt(2)],
        cartera=[make_coverage(1), make_coverage(2)],
    )
    for ids in ([1], [2], [1]):
        assert values(
            reprocess_receipts(spark, data_dir, out, ids=ids), "id", "estado"
        ) == [(ids[0], "ENVIADA")]
    assert values(published("cs_salestransaction"), "salestransactionseq") == [1, 2]


def test_reprocessing_deduplicates_transactions_and_never_reuses_surrogate_keys(
    spark, tables, out, published
):
    shared_policy, direct_policy, future_policy, existing_policy = range(1, 5)
    existing_key = {
        "orderid": "21500000004-0-1",
        "linenumber": 1,
        "sublinenumber": 1,
        "eventtypeid": "EMISION",
    }
    resent_key = {**existing_key, "orderid": "resent"}
    data_dir = tables(
        movimiento_recibos=[
            *(
                make_receipt(policy)
                for policy in (
                    shared_policy,
                    shared_policy,
                    direct_policy,
                    future_policy,
                    existing_policy,
                )
            ),
            make_receipt(shared_policy, num_recibo=None),
            make_receipt(shared_policy, num_recibo=2, idpais=131),
        ],
        cartera=[
            *(
                make_coverage(shared_policy, agent, share)
                for agent, share in [("0001", 60), ("0001", 50), ("0002", 40)]
            ),
            make_coverage(future_policy, fecha_inicio=WRONG),
            make_coverage(direct_policy, "0000"),
            make_coverage(existing_policy),
        ],
        cs_salestransaction=[
            {"salestransactionseq": 60, **existing_key},
            {"salestransactionseq": 70, **resent_key},
        ],
        lineas_fichero=[make_feed_line("TXN", **resent_key)],
    )
    archive_transactions(spark, data_dir, out)
    assert values(
        reprocess_receipts(spark, data_dir, out),
        "id",
        "estado",
        "positionname",
        "cuota",
    ) == [
        (1, "DUPLICATE", None, None),
        (2, "ENVIADA", "0001-0000", Decimal("0.6")),
        (2, "ENVIADA", "0002-0000", Decimal("0.4")),
        (3, "SIN MEDIADOR", None, None),
        (4, "NO_CARTERA", None, None),
        (5, "DUPLICATE", None, None),
        (6, "INVALID", None, None),
        (7, "NO_CARTERA", None, None),
    ]
    assert values(
        published("movimiento_recibos").where("estadoreg = 'NO_CARTERA'"), "id"
    ) == [4, 6, 7]
    assert values(published("cs_salestransaction"), "salestransactionseq") == [
        60,
        71,
        72,
    ]
    assert values(
        published("cs_transactionassignment"), "salestransactionseq", "setnumber"
    ) == [(71, 1), (71, 2)]


def test_second_repair_does_not_insert_or_queue_duplicates(
    spark, broken, out, published
):
    queries.repair_effective_date(spark, broken, out)
    queries.repair_and_requeue(spark, broken, out)
    assert values(
        published("cartera").where(f"num_poliza = {MISDATED} AND activo = 1"),
        "fecha_efecto",
    ) == [START]
    assert values(published(queries.REPROCESS_QUEUE_TABLE), "id") == [
        MISSING,
        MISDATED,
        CANCELLED,
    ]


@pytest.mark.parametrize(
    ("reload", "ramo", "sent"),
    [
        (queries.reload_credit_portfolio, "CREDITO", "{}"),
        (queries.reload_surety_portfolio, "CAUCION", "{}-0"),
    ],
)
def test_reload_applies_feed_changes_and_preserves_manual_fixes(
    spark, tables, out, reload, ramo, sent
):
    def write_feed(agent: int, *policies: int) -> str:
        return tables(
            movimiento_polizas=[
                make_movement(n, ramo=ramo, idmediador=sent.format(agent))
                for n in policies
            ]
        )

    reload(spark, write_feed(7, 1, 2), out)
    queries.correct_policy(spark, write_feed(7), out, policy=1, active=False)
    assert values(
        reload(spark, write_feed(8, 1, 2, 3), out),
        "num_poliza",
        "origen",
        "cod_mediador",
        "modif_user",
    ) == [
        (1, "FIX", "0007", "MANUAL"),
        (2, "LOADED", "0008", "CARGA"),
        (3, "LOADED", "0008", "CARGA"),
    ]


def test_load_is_idempotent_after_portfolio_rewrite(spark, tables, out, published):
    data_dir = tables(movimiento_polizas=[make_movement(1)])
    for job in (
        queries.portfolio_from_credit,
        queries.fix_zero_shares,
        queries.portfolio_from_credit,
    ):
        job(spark, data_dir, out)
    assert values(published("cartera"), "num_poliza") == [1]


def test_fixes_validate_schema_and_replace_credit_policies_idempotently(
    spark, tables, out, published
):
    data_dir = tables(
        cartera=[
            make_coverage(1),
            make_coverage(1, num_anualidad=2),
            make_coverage(2),
            make_coverage(3, ramo="CAUCION"),
        ]
    )
    fixes_path = (
        tables(
            cartera=[make_coverage(1, "0009"), make_coverage(3, "0009", ramo="CAUCION")]
        )
        + "/cartera.parquet"
    )
    with pytest.raises(SchemaError, match="activo is missing"):
        queries.apply_portfolio_fixes(
            spark, data_dir, out, fixes=spark.read.parquet(fixes_path).drop("activo")
        )
    for _ in range(2):
        actions = values(
            queries.apply_portfolio_fixes(spark, data_dir, out, fixes=fixes_path),
            "accion",
            "num_poliza",
        )
        assert actions == [
            ("DELETE", 1),
            ("DELETE", 1),
            ("INSERT", 1),
            ("INSERT", 3),
            ("KEEP", 2),
            ("KEEP", 3),
        ]
    policy_agents = values(published("cartera"), "num_poliza", "cod_mediador")
    assert policy_agents == [(1, "0009"), (2, "0001"), (3, "0001"), (3, "0009")]
    assert published("cartera_bkp_20241105").count() == 4


def test_reload_backs_up_portfolio_and_preserves_corrections(
    spark, tables, out, published
):
    data_dir = tables(
        cartera=[make_coverage(1), make_coverage(2), make_coverage(3, ramo="CAUCION")],
        movimiento_polizas=[make_movement(1), make_movement(2)],
    )
    corrected_df = queries.correct_policy(
        spark, data_dir, out, policy=1, year=1, active=False, share=Decimal(50)
    )
    assert values(corrected_df, "activo", "p_intermediacion", "modif_user") == [
        (0, 50, "MANUAL")
    ]
    rows_before_reload = to_multiset(published("cartera"))

    reloaded_df = queries.reload_credit_portfolio(spark, data_dir, out)
    origins = values(reloaded_df, "num_poliza", "origen", "cod_mediador")
    assert origins == [(1, "FIX", "0001"), (2, "LOADED", "0002"), (3, "KEPT", "0001")]
    assert to_multiset(published("cartera_bkp_20241105")) == rows_before_reload
    assert values(published(queries.HAND_FIXED_TABLE), "num_poliza") == [1]


def test_feed_rows_are_appended_to_portfolio_copy(spark, tables, out, published):
    surety_movement = make_movement(3, ramo="CAUCION", idmediador="12-3-4", idpais=None)
    data_dir = tables(
        cartera=[make_coverage(1)],
        movimiento_polizas=[make_movement(2, idpais=28), surety_movement],
    )
    queries.portfolio_from_credit(spark, data_dir, out)
    queries.portfolio_from_surety(spark, data_dir, out)
    assert values(
        published("cartera"), "num_poliza", "cod_mediador", "cod_subclave", "idpais"
    ) == [
        (1, "0001", "0000", 116),
        (2, "0002", "0000", 116),
        (3, "0012", "03-4", None),
    ]


def test_null_policy_classification_matches_whole_modality_unless_nulls_match_nothing(
    spark, tables
):
    transfer_fields = {
        "idmodalidad": 73,
        "fecha_traspaso_pol_o": "20240101",
        "desc_sit_pol_o": "FINALIZADO",
    }
    data_dir = tables(
        movimiento_polizas=[
            make_movement(1, **transfer_fields),
            make_movement(2, **transfer_fields),
        ],
        lineas_fichero=[
            make_feed_line("CLASIF", modalidad="073", poliza="00000001"),
            {"tipo": "CLASIF", "linea": "073"},
        ],
    )
    assert queries.unclassified_transfers(spark, data_dir).isEmpty()
    assert values(
        queries.unclassified_transfers(spark, data_dir, nulls_match_nothing=True),
        "poliza",
    ) == ["00000002"]


def test_policy_trace_returns_requested_policies(spark, tables):
    data_dir = tables(
        cartera=[make_coverage(1), make_coverage(2)],
        movimiento_polizas=[make_movement(1)],
        movimiento_recibos=[make_receipt(2)],
    )
    trace_df = queries.policy_trace(spark, data_dir, policies=[1])
    assert values(trace_df, "num_poliza", "n_unmatched", "origen") == [
        (1, 0, "CARTERA"),
        (1, 0, "MOVIMIENTO"),
    ]
