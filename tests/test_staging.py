from datetime import date, datetime

import pytest

from corretaje.operators import partitions
from corretaje.operators.partitions import MIN_BITS, TABLE_LAYOUTS
from corretaje.plans.operations.queries import purge_batch
from corretaje.plans.staging import queries
from corretaje.plans.staging.store import FEED_FILES_TABLE
from corretaje.plans.staging.tables import STAGED_ASSIGNMENTS, STAGED_TRANSACTIONS
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.schemas import TRANSACTIONS
from corretaje.sources.warehouse import Warehouse
from tests.building import (
    make_feed_line,
    max_values_per_task,
    count_rows_written,
    sale,
    stored,
    make_transaction_key,
    values,
)


def test_every_line_is_either_parsed_or_quarantined(spark, scrambled, out):
    queries.ingest_feed_files(spark, scrambled, out)
    warehouse = Warehouse(spark, out)
    assert len(list(warehouse)) == 9
    ids = sorted(
        line_id
        for table in warehouse
        for line_id in values(warehouse.read(table), "id")
    )
    assert ids == values(BackOffice(spark, scrambled).lines, "id")


def test_reingesting_file_replaces_its_rows(spark, tables, out, published):
    initial_lines = [
        sale("a"),
        sale("b", importe="1,5"),
        {**sale("c"), "batchname": "other"},
    ]
    queries.ingest_feed_files(spark, tables(lineas_fichero=initial_lines), out)
    quarantined = values(
        published(queries.FEED_QUARANTINE_TABLE), "linea", "reason", "bad_field"
    )
    assert quarantined == [(initial_lines[1]["linea"], "BAD_VALUE", 7)]

    queries.ingest_feed_files(spark, tables(lineas_fichero=[sale("b")]), out)
    assert values(published("feed_txn"), "orderid", "fecha") == [
        ("b", date(2024, 1, 1)),
        ("c", date(2024, 1, 1)),
    ]
    assert published(queries.FEED_QUARANTINE_TABLE).isEmpty()


@pytest.mark.parametrize(
    ("job", "kind", "table", "rejects"),
    [
        (
            queries.stage_transactions,
            "TXN",
            STAGED_TRANSACTIONS,
            queries.REJECTED_TRANSACTIONS_TABLE,
        ),
        (
            queries.stage_assignments,
            "ASIG",
            STAGED_ASSIGNMENTS,
            queries.REJECTED_ASSIGNMENTS_TABLE,
        ),
    ],
)
def test_every_line_is_either_staged_or_rejected(
    spark, scrambled, out, published, job, kind, table, rejects
):
    staged_ids = values(job(spark, scrambled, out), "line_id")
    rejected_ids = values(published(rejects), "line_id")
    assert sorted(staged_ids + rejected_ids) == values(
        filter_by_kind(BackOffice(spark, scrambled).lines, kind), "id"
    )
    assert set(values(published(rejects), "prestage_status", "stage_status")) == {
        (3, 1)
    }
    assert published(table.name).dtypes == list(table.types.items())


def test_length_limit_counts_characters_and_new_lines_continue_key_sequence(
    spark, tables, out, published
):
    lines = [sale("😀" * 40), sale("x" * 41)]
    transactions = [{"salestransactionseq": 2**53 + 1}]
    queries.stage_transactions(
        spark, tables(lineas_fichero=lines, cs_salestransaction=transactions), out
    )
    staged_df = queries.stage_transactions(
        spark, tables(lineas_fichero=[*lines, sale("later")]), out
    )
    assert values(staged_df, "line_id", "stagesalestransactionseq") == [
        (1, 2**53 + 2),
        (3, 2**53 + 3),
    ]
    assert values(published(queries.REJECTED_TRANSACTIONS_TABLE), "reason") == [
        "orderid is longer than 40"
    ]


def test_set_numbers_continue_from_stored_and_staged_assignments(
    spark, tables, out, published
):
    assignment = make_feed_line("ASIG", **make_transaction_key("a"), positionname="new")
    for n_lines in (2, 3):
        data_dir = tables(
            lineas_fichero=[assignment] * n_lines,
            cs_salestransaction=[stored("a", 1, 3)],
        )
        queries.stage_assignments(spark, data_dir, out)
    set_numbers = values(published(STAGED_ASSIGNMENTS.name), "setnumber", "line_id")
    assert set_numbers == [(1, None), (3, None), (4, 1), (5, 2), (6, 3)]


def test_history_tables_have_source_columns_followed_by_process_id(
    spark, tables, out, published
):
    data_dir = tables(
        lineas_fichero=[sale("a"), sale("a")],
        cs_salestransaction=[stored("a", 1, 2), stored("b", 1)],
    )
    queries.archive_transactions(spark, data_dir, out, process_id=7)
    assert published("cs_salestransaction_hist").columns == [
        *TRANSACTIONS.columns,
        "id_proceso",
    ]
    assert published("cs_transactionassignment_hist").columns == [
        *published(queries.ASSIGNMENTS_TABLE).columns,
        "id_proceso",
    ]
    assert values(
        published("cs_transactionassignment_hist"), "setnumber", "id_proceso"
    ) == [(1, 7), (2, 7)]
    assert (
        values(published(TRANSACTIONS.name), "orderid")
        == values(published(queries.ASSIGNMENTS_TABLE), "orderid")
        == ["b"]
    )


def test_later_file_archives_live_receipt_version(spark, tables, out, published):
    version_line = make_feed_line(
        "RECIBOS", id_poliza="p", id_recibo="r", vers_recibo=1
    )
    first_file = [version_line, version_line, make_feed_line("RECIBOS", id_poliza="p")]
    queries.archive_receipt_versions(spark, tables(lineas_fichero=first_file), out)
    result_df = queries.archive_receipt_versions(
        spark, tables(lineas_fichero=[{**version_line, "id": 9}]), out
    )
    assert values(result_df, "line_id", "place", "id_proceso") == [
        (1, "HIST", 2),
        (2, "HIST", 9),
        (9, "LIVE", None),
    ]
    assert published("receipt_versions_hist").columns[0] == "id_proceso"
    assert values(published(queries.RECEIPT_VERSION_QUARANTINE_TABLE), "line_id") == [3]


def test_stage_feed_end_to_end_across_two_runs(spark, tables, out, published):
    def write_input(lines: list[dict], enabled_from: date) -> str:
        load_flag = {
            "tipo": "FLAG",
            "name": "CARGA_TXN",
            "genericboolean1": 1,
            "effectivestartdate": enabled_from,
        }
        return tables(
            lineas_fichero=lines,
            catalogo=[load_flag, {"tipo": "PRODUCT", "codigo": "11_01"}],
            cs_position=[
                {"name": "agent", "titlename": "TTL_AG", "genericattribute1": "C1"}
            ],
            cs_salestransaction=[stored("kept", 1), stored("a", 1)],
        )

    early_line = {**sale("early"), "createdate": datetime(2023, 1, 1)}
    lines = [
        early_line,
        sale(""),
        sale("x", ramo=12),
        sale("x", codigo="C2"),
        sale("a"),
        sale("a"),
        sale("b"),
    ]
    first_run_df = queries.stage_feed(
        spark, write_input(lines, date(2024, 1, 1)), out, process_id=1
    )
    assert values(first_run_df, "id", "status", "replaces", "stageseq") == [
        (1, "OFF", None, None),
        (2, "INVALID", None, None),
        (3, "NO_PRODUCT", None, None),
        (4, "NO_POSITION", None, None),
        (5, "SUPERSEDED", None, None),
        (6, "STAGED", True, 3),
        (7, "STAGED", False, 4),
    ]
    assert values(
        published(FEED_FILES_TABLE), "n_lines", "n_staged", "n_off", "id_proceso"
    ) == [(7, 2, 1, 1)]
    assert values(published(queries.REJECTED_TRANSACTIONS_TABLE), "reason") == [
        "INVALID",
        "NO_POSITION",
        "NO_PRODUCT",
    ]
    assert values(
        published("cs_transactionassignment_hist"), "orderid", "id_proceso"
    ) == [("a", 1)]
    assert values(published(TRANSACTIONS.name), "orderid") == ["kept"]

    stale_line = {**sale("a"), "id": 0}
    second_run_df = queries.stage_feed(
        spark,
        write_input([*lines, sale("b"), stale_line], date(2020, 1, 1)),
        out,
        process_id=2,
    )
    assert values(second_run_df, "id", "status", "stageseq") == [
        (0, "SUPERSEDED", None),
        (1, "STAGED", 5),
        (8, "STAGED", 6),
    ]
    for table in (STAGED_TRANSACTIONS.name, STAGED_ASSIGNMENTS.name):
        assert values(published(table), "orderid", "line_id") == [
            ("a", 6),
            ("b", 8),
            ("early", 1),
        ]
        assert values(published(f"{table}_hist"), "line_id", "id_proceso") == [(7, 2)]


def test_fetch_batch_returns_requested_batch_in_order(spark, sample):
    batch = (
        queries.number_batches(spark, sample, size=700)
        .where("batch_id = 6")
        .orderBy("place_in_batch")
        .collect()
    )
    assert 0 < len(batch) < 700
    page = queries.fetch_batch(spark, sample, batch_id=6, size=700).collect()
    assert [row.id for row in page] == [row.id for row in batch]


def test_fetch_batch_reuses_row_numbers_until_lines_change(spark, tables, out):
    data_dir = tables(lineas_fichero=[sale("a")] * 5)
    pages = [
        values(
            queries.fetch_batch(spark, data_dir, out, batch_id=batch_id, size=3), "id"
        )
        for batch_id in (1, 2)
    ]
    assert pages == [[1, 2, 3], [4, 5]]
    assert count_rows_written(out, queries.LINE_NUMBERS_TABLE) == 5
    extended_dir = tables(lineas_fichero=[sale("a")] * 7)
    assert values(
        queries.fetch_batch(spark, extended_dir, out, batch_id=2, size=3), "id"
    ) == [4, 5, 6]


@pytest.fixture
def history_with(tables):
    """Return a function that writes the given feed lines and ten stored transactions for each of three months."""
    return lambda *lines: tables(
        lineas_fichero=list(lines),
        catalogo=[
            {
                "tipo": "FLAG",
                "name": "CARGA_TXN",
                "genericboolean1": 1,
                "effectivestartdate": date(2024, 1, 1),
            },
            {"tipo": "PRODUCT", "codigo": "11_01"},
        ],
        cs_position=[
            {"name": "agent", "titlename": "TTL_AG", "genericattribute1": "C1"}
        ],
        cs_salestransaction=[
            {
                **stored(f"{month}-{n}", 1),
                "compensationdate": datetime(2024, month, 1),
                "batchname": f"load {month}",
            }
            for month in (1, 2, 3)
            for n in range(10)
        ],
    )


def test_rows_written_scale_with_load_size_not_history_size(spark, history_with, out):
    fact_tables = [
        TRANSACTIONS.name,
        queries.ASSIGNMENTS_TABLE,
        STAGED_TRANSACTIONS.name,
        STAGED_ASSIGNMENTS.name,
    ]
    rows_written = []
    for process_id, lines in enumerate(
        [[sale("new")], [sale("new")], [sale("new"), sale("3-0")]]
    ):
        queries.stage_feed(spark, history_with(*lines), out, process_id=process_id)
        rows_written.append(count_rows_written(out, *fact_tables) - sum(rows_written))
    transactions_df = BackOffice(spark, history_with()).transactions
    partition_by_order = dict(
        transactions_df.select(
            "orderid", TABLE_LAYOUTS[TRANSACTIONS.name].partition(MIN_BITS)
        ).collect()
    )
    n_colocated = list(partition_by_order.values()).count(partition_by_order["3-0"]) - 1
    assert rows_written == [2 * 30 + 2, 0, 2 * n_colocated + 2] and n_colocated < 9
    for _ in range(2):
        queries.stage_assignments(spark, history_with(), out)
    assert count_rows_written(out, *fact_tables) - sum(rows_written) == 29


def test_large_feed_is_split_into_bounded_write_tasks(
    spark, history_with, out, published, monkeypatch
):
    monkeypatch.setattr(partitions, "VALUES_PER_TASK", 5000)
    outcomes_df = queries.stage_feed(
        spark, history_with(*(sale(f"1-{n}") for n in range(400))), out
    )
    assert values(outcomes_df, "id", "replaces", "stageseq") == [
        (n, n <= 10, 30 + n) for n in range(1, 401)
    ]
    for table in (STAGED_TRANSACTIONS, STAGED_ASSIGNMENTS):
        assert max_values_per_task(out, table.name) <= 5000
        assert values(published(table.name), "line_id") == list(range(1, 401))
        assert published(table.name).dtypes == list(table.types.items())


def test_load_restage_and_purge_leave_no_duplicates_or_orphans(
    spark, history_with, out, published
):
    early_line = {**sale("off"), "createdate": datetime(2023, 1, 1)}
    second_file = [{**line, "batchname": "load 2"} for line in (sale("b"), sale(""))]
    assignment = make_feed_line(
        "ASIG", **make_transaction_key("3-0"), positionname="new"
    )
    data_dir = history_with(
        early_line, sale("1-0"), sale("1-0"), *second_file, assignment
    )
    queries.stage_feed(spark, data_dir, out)
    assert values(queries.stage_transactions(spark, data_dir, out), "line_id") == [3, 4]
    queries.stage_assignments(spark, data_dir, out)

    restaged_df = queries.restage_load(spark, data_dir, out, patterns=["load 2"])
    assert values(restaged_df, "id", "status", "stageseq", "setnumber") == [
        (3, "STAGED", 31, None),
        (4, "STAGED", 32, None),
        (5, "REJECTED", None, None),
        (6, "STAGED", None, 2),
    ]
    log_df = published(queries.STAGING_LOG_TABLE).where(
        "table_name = 'staged_transactions'"
    )
    assert values(log_df, "accion", "n_rows") == [("DELETE", 1), ("INSERT", 1)]

    assert purge_batch(spark, data_dir, out, patterns=["load 2"]).count() == 5
    for table in Warehouse(spark, out):
        assert (
            "batchname" not in published(table).columns
            or published(table).where("batchname = 'load 2'").isEmpty()
        )
    live_keys = values(published(TRANSACTIONS.name), "salestransactionseq")
    assert (
        values(published(queries.ASSIGNMENTS_TABLE), "salestransactionseq")
        == live_keys
        == [*range(2, 11), *range(21, 31)]
    )


def test_purge_rewrites_only_affected_months(spark, tables, out, published):
    sales = [(1, "good"), (1, "good"), (2, "good"), (2, "bad"), (3, None)]
    transactions = [
        {"compensationdate": datetime(2024, month, 1), "batchname": batch_name}
        for month, batch_name in sales
    ]
    data_dir = tables(cs_salestransaction=transactions)
    queries.archive_transactions(spark, data_dir, out)
    written_before = count_rows_written(out, TRANSACTIONS.name)
    for _ in range(2):
        purge_batch(spark, data_dir, out, patterns=["bad"])
        assert values(published(TRANSACTIONS.name), "salestransactionseq") == [
            1,
            2,
            3,
            5,
        ]
        assert count_rows_written(out, TRANSACTIONS.name) == written_before + 1
