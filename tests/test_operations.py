from datetime import date, datetime

import pytest

from corretaje.plans.operations import queries
from tests.building import values
from tests.load_chains import random_chain_events, replay_sequentially


@pytest.mark.parametrize(
    "rules", [{}, {"exact_names": True}, {"expected_files": 3}], ids=str
)
def test_load_chain_state_matches_sequential_replay(
    spark, tables, out, published, rules
):
    events = random_chain_events(3000)
    expected_state, ignored_ids = replay_sequentially(events, **rules)
    assert {row[1] for row in expected_state} >= {2, 3, 9}
    assert (
        values(
            queries.load_chain_state(
                spark, tables(registro_procesos=events), out, **rules
            )
        )
        == expected_state
    )
    assert values(published(queries.CHAIN_WARNINGS_TABLE), "id") == ignored_ids


def test_last_pay_run_returns_both_pay_time_variants(spark, tables):
    stages = ["CompensateAndPay", "Post", "Finalize"] * 2
    base_run = {
        "tipo": "RUN",
        "periodseq": 1,
        "command": "PipelineRun",
        "status": "Successful",
    }
    runs = [
        {
            **base_run,
            "fecha_hora": datetime(2024, 1, 1, hour),
            "runparameters": f"[Sequence]{stage}",
        }
        for hour, stage in enumerate(stages, 1)
    ]
    [result] = queries.last_pay_run(spark, tables(registro_procesos=runs)).collect()
    assert (result.pay_time.hour, result.pay_time_last_finalize.hour) == (1, 4)


def make_log_record(text: str = "", day: int = 1, **overrides) -> dict:
    return {
        "tipo": "LOG",
        "nivel": "info",
        "texto": text,
        "fecha_hora": datetime(2024, 1, day),
        **overrides,
    }


def test_gated_log_continues_per_process_counter_across_runs(spark, tables, out):
    flags = [{"tipo": "FLAG", "name": "info", "genericboolean1": 1}]
    messages = [
        make_log_record(id_proceso=1),
        make_log_record(id_proceso=1, nivel="debug"),
        make_log_record(),
    ]
    queries.gated_log(spark, tables(registro_procesos=messages, catalogo=flags), out)
    log_df = queries.gated_log(
        spark, tables(registro_procesos=messages * 2, catalogo=flags), out
    )
    assert values(log_df, "id", "id_proceso", "contador") == [
        (1, 1, 1),
        (3, None, 1),
        (4, 1, 2),
        (6, None, 2),
    ]


def test_log_searches_accept_time_bounds_and_search_terms(spark, tables):
    messages = [
        make_log_record("load", 1),
        make_log_record("load", 2),
        make_log_record("load ok", 2),
        make_log_record("load 5%", 3),
    ]
    data_dir = tables(registro_procesos=messages)
    filters = {"since": datetime(2024, 1, 2), "include": "load%"}
    assert values(
        queries.log_window(spark, data_dir, **filters, exclude="%ok"), "id"
    ) == [2, 4]
    assert values(
        queries.log_window(
            spark, data_dir, **filters, exclude=None, day=date(2024, 1, 2)
        ),
        "id",
    ) == [2, 3]
    matches_df = queries.tagged_text_search(spark, data_dir, terms=["%", "o", "O"])
    assert values(matches_df, "term", "n_rows") == [("%", 1), ("o", 4)]


def test_purge_batch_deletes_pattern_matches_and_keeps_null_batch_names(
    spark, tables, out, published
):
    data_dir = tables(
        cs_salestransaction=[
            {"batchname": name} for name in ("bad_1", "bad-2", "Bad_3", None)
        ]
    )
    queries.purge_batch(spark, data_dir, out, patterns=["bad__"])
    assert values(published("cs_salestransaction"), "batchname") == [None, "Bad_3"]


def test_second_backup_on_same_day_is_skipped(spark, tables, out):
    for n_rows, is_new in [(1, True), (2, False)]:
        backups_df = queries.snapshot_backup(
            spark, tables(cartera=[{}] * n_rows), out, tables=["cartera"]
        )
        assert values(backups_df, "backup", "is_new", "n_rows") == [
            ("cartera_bkp_20241105", is_new, 1)
        ]
