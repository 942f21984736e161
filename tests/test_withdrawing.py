"""Check that rolling back a load leaves the tables as if it had never been ingested."""

from datetime import date, datetime
from pathlib import Path

import pytest

from corretaje.operators import partitions
from corretaje.plans.operations.queries import (
    lay_out_tables,
    preview_purge,
    purge_batch,
)
from corretaje.plans.portfolio.queries import repair_and_requeue
from corretaje.plans.receipts.queries import reload_receipts, reprocess_receipts
from corretaje.plans.settlement.instalments import INSTALMENTS_TABLE
from corretaje.plans.settlement.queries import reload_instalments
from corretaje.plans.staging import queries, withdrawing
from corretaje.sources.back_office import BackOffice
from corretaje.sources.warehouse import Warehouse
from tests.building import (
    to_multiset,
    make_feed_line,
    receipt,
    count_rows_written,
    sale,
    stored,
    make_transaction_key,
    values,
)

TXN_LOAD_FLAG = {
    "tipo": "FLAG",
    "name": "CARGA_TXN",
    "genericboolean1": 1,
    "effectivestartdate": date(2024, 1, 1),
}
RECEIPT_VERSION_LINE = make_feed_line(
    "RECIBOS", id_poliza="p", id_recibo="r", vers_recibo=1
)


def with_batch_name(batch_name: str, *rows: dict) -> list[dict]:
    return [{**row, "batchname": batch_name} for row in rows]


@pytest.fixture
def data(tables):
    """Return a function that writes a data directory with the reference data needed to pass feed validation."""
    agent = {"name": "agent", "titlename": "TTL_AG", "genericattribute1": "C1"}
    return lambda **rows: tables(
        catalogo=[TXN_LOAD_FLAG, {"tipo": "PRODUCT", "codigo": "11_01"}],
        cs_position=[agent],
        **rows,
    )


@pytest.fixture
def tables_holding(spark, out):
    def find_tables(batch_name: str) -> list[str]:
        warehouse = Warehouse(spark, out)
        dfs_by_table = {
            table: df
            for table in warehouse
            if "batchname" in (df := warehouse.read(table)).columns
        }
        return [
            table
            for table, df in dfs_by_table.items()
            if not df.where(df.batchname == batch_name).isEmpty()
        ]

    return find_tables


def test_purge_deletes_from_all_tables_and_restores_superseded_rows(
    spark, data, out, published, tables_holding
):
    good_lines = with_batch_name("good", sale("staged"), RECEIPT_VERSION_LINE)
    bad_lines = with_batch_name(
        "bad",
        sale("staged"),
        sale("old"),
        sale("twice"),
        sale("own"),
        sale(""),
        RECEIPT_VERSION_LINE,
        RECEIPT_VERSION_LINE,
    )
    later_lines = with_batch_name("later", sale("twice", codigo="unknown"))
    other_tables = {
        "cs_salestransaction": [
            stored("old", 1, 2),
            stored("twice", 1),
            *with_batch_name("bad", stored("own", 1)),
        ],
        "movimiento_recibos": with_batch_name(
            "bad", receipt(1, estadoreg="NO_CARTERA")
        ),
    }
    queries.stage_feed(
        spark, data(lineas_fichero=good_lines, **other_tables), out, process_id=1
    )
    staged_before = {
        table: to_multiset(published(table))
        for table in ("staged_transactions", "staged_assignments")
    }
    data_dir = data(lineas_fichero=good_lines + bad_lines + later_lines, **other_tables)
    for job in (
        queries.stage_feed,
        queries.archive_transactions,
        queries.archive_receipt_versions,
        repair_and_requeue,
    ):
        job(spark, data_dir, out)
    history_tables = {
        f"{table}_hist"
        for table in (
            "cs_salestransaction",
            "cs_transactionassignment",
            "receipt_versions",
        )
    }
    tables_with_batch = set(tables_holding("bad"))
    assert {*history_tables, "receipts_for_review"} <= tables_with_batch

    files_before = set(Path(out).rglob("*"))
    preview = values(preview_purge(spark, data_dir, out, patterns=["bad"]))
    assert set(Path(out).rglob("*")) == files_before
    affected_tables = {
        *tables_with_batch,
        "staged_files",
        "lineas_fichero",
        "movimiento_recibos",
    }
    assert {table for table, _, n_deleted, _ in preview if n_deleted} == affected_tables
    assert [
        (table, batch_name, n_restored)
        for table, batch_name, _, n_restored in preview
        if n_restored
    ] == [
        ("cs_salestransaction", None, 1),
        ("cs_transactionassignment", None, 2),
        ("receipt_versions", "good", 1),
        ("staged_assignments", "good", 1),
        ("staged_transactions", "good", 1),
    ]

    purge_batch(spark, data_dir, out, patterns=["bad"])
    assert tables_holding("bad") == []
    assert to_multiset(published("cs_salestransaction")) == to_multiset(
        BackOffice(spark, data_dir).transactions.where("orderid = 'old'")
    )
    assert values(published("cs_transactionassignment"), "orderid", "setnumber") == [
        ("old", 1),
        ("old", 2),
    ]
    assert values(published("cs_salestransaction_hist"), "orderid") == ["twice"]
    assert {
        table: to_multiset(published(table)) for table in staged_before
    } == staged_before
    assert (
        published("staged_transactions_hist").isEmpty()
        and published("receipt_versions_hist").isEmpty()
    )
    assert values(published("receipt_versions"), "line_id") == [2]


def test_purge_restores_receipts_superseded_only_by_purged_load(
    spark, tables, out, published
):
    data_dir = tables(movimiento_recibos=[receipt(number) for number in (1, 2, 3)])
    for id_offset, (batch_name, numbers) in zip(
        (10, 20, 30), [("early", [3]), ("bad", [1, 2, 3, 4]), ("late", [2])]
    ):
        rows = with_batch_name(
            batch_name, *(receipt(number, id=id_offset + number) for number in numbers)
        )
        reload_receipts(
            spark,
            data_dir,
            out,
            load=BackOffice(spark, tables(movimiento_recibos=rows)).receipts,
        )
    counts_df = purge_batch(spark, data_dir, out, patterns=["bad"]).where(
        "n_before > 0"
    )
    assert values(counts_df, "n_deleted", "n_after") == [(3, 3)]
    assert values(published("movimiento_recibos"), "id") == [1, 13, 32]
    assert values(published("movimiento_recibos_hist"), "id") == [2, 3]


def test_purge_requeues_duplicates_of_purged_transactions(
    spark, tables, out, published
):
    start_date = date(2024, 1, 1)
    policy_year = {"num_poliza": 1, "num_anualidad": 1, "idpais": 116, "activo": 1}
    unmatched_fields = {
        "estadoreg": "NO_CARTERA",
        "num_periodo": 1,
        "idpais": 116,
        "fecha_efecto_anualidad": start_date,
    }
    receipts = [
        receipt(number, batchname=batch_name, **unmatched_fields)
        for number, batch_name in zip((1, 1, 2, 2), "abba")
    ]
    portfolio_rows = [
        {**policy_year, "fecha_efecto": start_date, "fecha_inicio": start_date}
    ]
    data_dir = tables(movimiento_recibos=receipts, cartera=portfolio_rows)
    assert values(
        reprocess_receipts(spark, data_dir, out).where("estado = 'DUPLICATE'"), "id"
    ) == [1, 3]

    purge_batch(spark, data_dir, out, patterns=["b"])
    assert values(published("movimiento_recibos"), "id", "estadoreg") == [
        (1, "NO_CARTERA"),
        (4, "PROCESADO"),
    ]
    reprocess_receipts(spark, data_dir, out, run_time=datetime(2024, 12, 1))
    assert values(published("cs_salestransaction"), "batchname") == ["a", "a"]


def test_purge_restores_superseded_instalments(spark, tables, out, published):
    good_lines = with_batch_name(
        "good",
        *(make_feed_line("CUOTAS", id_cuota=number, importe=10) for number in (1, 2)),
    )
    bad_lines = with_batch_name(
        "bad",
        *(make_feed_line("CUOTAS", id_cuota=number, importe=99) for number in (2, 3)),
    )
    data_dir = tables(lineas_fichero=good_lines + bad_lines)
    reload_instalments(spark, data_dir, out)
    for _ in range(2):
        purge_batch(spark, data_dir, out, patterns=["bad"])
        assert values(published(INSTALMENTS_TABLE), "id_cuota", "importe") == [
            (1, 10),
            (2, 10),
        ]


def test_revert_relinks_version_history_and_recovers_from_interruption(
    spark, data, out, stop_once, tables_holding
):
    lines = [
        *with_batch_name("good", sale("between"), sale("last"), RECEIPT_VERSION_LINE),
        *with_batch_name(
            "bad",
            sale("between"),
            sale("last"),
            sale("only"),
            sale("first"),
            RECEIPT_VERSION_LINE,
        ),
        *with_batch_name("good", sale("between"), sale("first"), RECEIPT_VERSION_LINE),
    ]
    transactions = [
        stored("only", 1, 2),
        stored("first"),
        *with_batch_name("bad", stored("untouched", 1)),
    ]
    queries.load_transactions(
        spark, data(lineas_fichero=lines[:3], cs_salestransaction=transactions), out
    )
    data_dir = data(lineas_fichero=lines)
    queries.load_transactions(spark, data_dir, out)
    queries.archive_receipt_versions(spark, data_dir, out)

    stop_once(lambda manifest: True, published=True)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        queries.revert_load(spark, data_dir, out, patterns=["b_d"])
    assert values(
        queries.revert_load(spark, data_dir, out, patterns=["b_d"]).drop("batchname")
    ) == [
        ("RECIBOS", 3, "HIST", 11, False, None),
        ("RECIBOS", 11, "LIVE", None, False, None),
        ("STORED", 1, "LIVE", None, True, 2),
        ("STORED", 2, "HIST", 10, False, 0),
        ("TXN", 1, "HIST", 9, False, None),
        ("TXN", 2, "LIVE", None, True, None),
        ("TXN", 9, "LIVE", None, False, None),
        ("TXN", 10, "LIVE", None, False, None),
    ]
    assert tables_holding("bad") == []


def test_restage_applies_feed_validation_and_ingests_corrected_file(
    spark, data, out, published
):
    good_lines = with_batch_name("good", sale("a"), sale("overtaken"))
    bad_lines = with_batch_name(
        "bad", sale("b"), sale("b"), sale("refused", ramo=12), sale("overtaken")
    )
    data_dir = data(
        lineas_fichero=[
            *good_lines,
            *bad_lines,
            make_feed_line(
                "ASIG", **make_transaction_key("a"), positionname="never staged"
            ),
        ]
    )
    queries.stage_feed(spark, data_dir, out)
    staging_tables = [
        "staged_transactions",
        "staged_assignments",
        "rejected_transaction_lines",
    ]
    rows_before = {table: to_multiset(published(table)) for table in staging_tables}
    queries.restage_load(spark, data_dir, out, patterns=["bad"])
    assert {
        table: to_multiset(published(table)) for table in staging_tables
    } == rows_before

    queries.restage_load(
        spark, data(lineas_fichero=good_lines + bad_lines[:1]), out, patterns=["bad"]
    )
    products = values(published("staged_transactions"), "line_id", "productid")
    assert products == [(1, "11_01"), (2, "11_01"), (3, "11_01")]
    assert values(published("staged_assignments"), "line_id") == [1, 2, 3]


def test_small_purge_joins_and_rewrites_few_rows_of_large_history(
    spark, data, out, published, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 20)
    order_ids = [f"order {number}" for number in range(300)]
    lines = with_batch_name("good", *map(sale, order_ids[1:])) + with_batch_name(
        "bad", sale(order_ids[0])
    )
    data_dir = data(lineas_fichero=lines, cs_salestransaction=[*map(stored, order_ids)])
    history_table = "cs_salestransaction_hist"
    queries.archive_transactions(spark, data_dir, out)
    assert {(history_table, 1, 16), ("transaction_claims", 1, 16)} <= set(
        values(lay_out_tables(spark, data_dir, out))
    )

    original_attach = withdrawing.attach
    join_row_counts = []
    written_before = count_rows_written(out, history_table, "transaction_claims")

    def counting_attach(df, *args):
        join_row_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(withdrawing, "attach", counting_attach)
    purge_batch(spark, data_dir, out, patterns=["bad"])
    assert (
        values(published("cs_salestransaction"), "orderid") == order_ids[:1]
        and published(history_table).count() == 299
    )
    assert (
        0 < max(join_row_counts) < 40
        and count_rows_written(out, history_table, "transaction_claims")
        - written_before
        < 80
    )
