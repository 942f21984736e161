from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from corretaje.sources.schemas import (
    CREDITS,
    RECEIPTS,
    RECORDS,
    TABLES,
    TRANSACTIONS,
    Table,
)
from corretaje.streaming import jobs, queries, sinks
from corretaje.streaming.chain_store import CHAIN_EVENTS, CHAIN_SUMMARIES
from corretaje.streaming.runner import read_file_stream
from tests.building import make_arrow_table, receipt, count_rows_written, values
from tests.load_chains import random_chain_events, replay_sequentially


@pytest.fixture
def current(spark, out):
    return lambda table: jobs.read_table_state(spark, out, table)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a factory that creates a table's file stream and a function that writes a new input file to it."""

    def create_source(table: Table):
        landing_dir = tmp_path / table.name
        file_numbers = count()
        landing_dir.mkdir()

        def write_file(*rows: dict) -> None:
            pq.write_table(
                make_arrow_table(table.name, list(rows)),
                landing_dir / f"{next(file_numbers)}.parquet",
            )

        return (
            read_file_stream(spark, str(landing_dir), table.ddl, files_per_batch=1),
            write_file,
        )

    return create_source


def test_overwritten_source_ingests_only_new_rows_without_rewriting_history(
    spark, tables, out
):
    data_dir = tables(movimiento_recibos=[receipt(number) for number in range(40)])
    queries.receipt_upsert_stream(spark, data_dir, out, batches=2)
    extended_table = make_arrow_table(
        RECEIPTS.name, [receipt(number % 40) for number in range(42)]
    )
    pq.write_table(extended_table, Path(data_dir, f"{RECEIPTS.name}.parquet"))
    assert (
        values(
            queries.receipt_upsert_stream(spark, data_dir, out, batches=2), "n_copies"
        )
        == [1] * 38 + [2] * 2
    )
    assert count_rows_written(out, jobs.CURRENT_RECEIPTS) == 42


def test_late_stale_record_does_not_overwrite_newer_record(landing, out, current):
    stream, write_file = landing(RECEIPTS)

    def upsert_and_read(*rows):
        write_file(*rows)
        jobs.upsert_receipts(stream, out).awaitTermination()
        return values(current(jobs.CURRENT_RECEIPTS), "id", "n_copies")

    assert upsert_and_read(receipt(1, id=1), receipt(1, id=2, cod_aval=None)) == [
        (1, 1),
        (2, 1),
    ]
    stale_receipt = receipt(1, id=3, createdate=datetime(2023, 1, 1))
    assert upsert_and_read(stale_receipt, receipt(1, id=4, cod_aval=None)) == [
        (1, 2),
        (2, 1),
        (4, 1),
    ]
    assert upsert_and_read(receipt(1, id=5)) == [(2, 1), (4, 1), (5, 3)]


def test_credits_match_transactions_in_either_arrival_order(landing, out, current):
    (transaction_stream, write_transactions), (credit_stream, write_credits) = landing(
        TRANSACTIONS
    ), landing(CREDITS)

    def match_and_read(transaction_seq: int, credited_seq: int):
        write_transactions(
            {"salestransactionseq": transaction_seq, "estado": "ENVIADA"}
        )
        write_credits(
            {"salestransactionseq": credited_seq, "genericnumber3": Decimal("0.005")}
        )
        jobs.match_credits(transaction_stream, credit_stream, out).awaitTermination()
        return values(
            current(jobs.CREDIT_MATCHES), "salestransactionseq", "status", "commission"
        )

    cent = Decimal("0.01")
    assert match_and_read(transaction_seq=1, credited_seq=2) == [
        (1, "UNCREDITED", 0),
        (2, "ORPHAN", cent),
    ]
    assert match_and_read(transaction_seq=2, credited_seq=1) == [
        (1, "CREDITED", cent),
        (2, "CREDITED", cent),
    ]


def test_running_monitor_aggregates_very_late_rows_by_event_date(
    spark, landing, out, current
):
    stream, write_file = landing(RECEIPTS)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monitor = jobs.watch_daily_loads(stream, out, every="100 milliseconds")
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        for loaded_at, expected in [
            (datetime(2024, 1, 3, 23, 59), (1, 0, 10)),
            (datetime(2026, 1, 1), (2, 1, 20)),
        ]:
            write_file(receipt(1, fecha_datos=date(2024, 1, 1), createdate=loaded_at))
            monitor.processAllAvailable()
            assert values(current(jobs.DAILY_LOADS), "n_rows", "n_late", "amount") == [
                expected
            ]
    finally:
        monitor.stop()


@pytest.mark.parametrize("delay", [0, 30, 10_000])
def test_chain_state_matches_sequential_replay_for_any_arrival_order(
    landing, out, current, delay
):
    stream, write_file = landing(RECORDS)
    events = random_chain_events(330)
    rng = Random(delay)
    events.sort(
        key=lambda event: event["fecha_hora"] + timedelta(minutes=rng.randint(0, delay))
    )
    for start, end in [(0, 40), (40, 200), (200, 325), (325, 330)]:
        write_file(*events[start:end])
        jobs.track_load_chains(stream, out).awaitTermination()
        assert (
            values(current(jobs.CHAIN_CONTROL)) == replay_sequentially(events[:end])[0]
        )


@pytest.fixture
def rows_opened(monkeypatch):
    """Record the table name and row count for each read of stored chain partitions."""
    original_load, reads = DataFrameReader.load, []

    def counting_load(reader, paths, *args, **options):
        reads.append(
            (
                Path(paths[0]).parents[1].name,
                sum(count_rows_written(path, "") for path in paths),
            )
        )
        return original_load(reader, paths, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", counting_load)
    return reads


def make_chain_event(event_id: int, chain: str, state: int = 1) -> dict:
    event = {
        "id": event_id,
        "fecha_hora": datetime(2024, 1, 1),
        "cadena": chain,
        "estado": state,
    }
    return {**event, "tipo": "CONTROL", "raiz": f"R{event_id}."}


def test_micro_batch_reads_only_affected_chains_regardless_of_history_size(
    landing, out, current, rows_opened
):
    (stream, write_file), event_ids = landing(RECORDS), count(1)
    write_file(*(make_chain_event(next(event_ids), "m") for _ in range(2)))
    for batch_id in range(3):
        write_file(
            *(
                make_chain_event(next(event_ids), f"{prefix}{batch_id}-{n}")
                for prefix in "az"
                for n in range(50)
            )
        )
    write_file(make_chain_event(0, "m"))
    jobs.track_load_chains(stream, out).awaitTermination()
    assert rows_opened == [(CHAIN_SUMMARIES, 1), (CHAIN_EVENTS, 2)]
    assert values(
        current(jobs.CHAIN_CONTROL).where("cadena = 'ODL_m'"), "num_fich"
    ) == [3]


def test_large_chain_is_replayed_only_when_late_event_changes_past_state(
    landing, out, current, rows_opened
):
    (stream, write_file), events = landing(RECORDS), []

    def process_and_get_reads(*id_state_pairs: tuple[int, int]) -> list:
        rows_opened.clear()
        events.extend(
            make_chain_event(event_id, "busy", state)
            for event_id, state in id_state_pairs
        )
        write_file(*events[-len(id_state_pairs) :])
        jobs.track_load_chains(stream, out).awaitTermination()
        assert values(current(jobs.CHAIN_CONTROL)) == replay_sequentially(events)[0]
        return rows_opened

    assert (
        process_and_get_reads(
            *((event_id, 1 if event_id < 100 else 4) for event_id in range(2, 2002, 2))
        )
        == []
    )
    in_order = (3000, 5)
    before_first_event = (1, 4)
    lower_state = (501, 1)
    repeated_state = (503, 4)
    assert process_and_get_reads(
        in_order, before_first_event, lower_state, repeated_state
    ) == [(CHAIN_SUMMARIES, 1)]
    assert process_and_get_reads((505, 6)) == [
        (CHAIN_SUMMARIES, 1),
        (CHAIN_EVENTS, 1004),
    ]


def test_snapshot_is_deferred_until_changes_exceed_its_size_and_old_versions_stay_readable(
    spark, out, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_INTERVAL", 1)
    monkeypatch.setattr(sinks, "OPENING_BYTES", 0)
    table = sinks.KeyedTable(spark, out, "numbers", ["key"])
    expected_states = [{}]
    for batch_id, n_rows in enumerate([5000, 3, 0, 8000, 2]):
        table.changes.add(
            batch_id,
            spark.range(0, n_rows, 1, 1).selectExpr(
                "nullif(id, 0) AS key", f"{batch_id} AS value"
            ),
        )
        for _ in range(2):
            table.snapshot_if_due(batch_id)
        expected_states.append(
            expected_states[-1] | {key or None: batch_id for key in range(n_rows)}
        )
    assert table.snapshots.numbers() == [0, 3]
    assert [values(table.read(batch_id)) for batch_id in range(5)] == [
        list(state.items()) for state in expected_states[1:]
    ]
    with pytest.raises(LookupError):
        table.read(-1)
