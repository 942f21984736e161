"""Verify that reads and writes scale with the size of the change, not the size of the table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from corretaje.operators import partitions
from corretaje.operators.edits import update_where
from corretaje.operators.maintenance import create_table
from corretaje.operators.partitions import PartitionLayout, PartitionSelection
from corretaje.plans.operations.queries import lay_out_tables
from corretaje.plans.portfolio.queries import correct_policy, fix_zero_shares
from corretaje.plans.receipts.queries import (
    RELOAD_COUNTS_TABLE,
    hold_collected_before_issued,
    reload_receipts,
)
from corretaje.plans.staging.queries import archive_receipt_versions
from corretaje.sources.schemas import Table
from corretaje.sources.warehouse import Warehouse, append
from tests.building import (
    to_multiset,
    make_feed_line,
    max_values_per_task,
    receipt,
    count_rows_written,
    values,
)


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 20)


@pytest.fixture
def numbers(spark, out):
    """Return a function that opens the current snapshot of the `numbers` table."""
    return lambda: PartitionSelection.of(
        Warehouse(spark, out), "numbers", PartitionLayout(["id"], "day")
    )


def make_dated_df(spark, start: int, end: int, day: date | None):
    return spark.range(start, end, numPartitions=2).withColumn(
        "day", F.lit(day).cast("date")
    )


def test_key_lookup_prunes_to_one_partition_per_month_and_load(spark, numbers):
    table = numbers()
    table.warehouse.publish(
        table.appended(
            make_dated_df(spark, 0, 300, date(2024, 1, 5)).union(
                make_dated_df(spark, 0, 40, None)
            )
        )
    )
    assert (
        sorted(len(name.split("_")[1]) for name in numbers().names)
        == [2] * 4 + [4] * 16
    )
    table = numbers()
    late_df = make_dated_df(spark, 300, 305, date(2024, 1, 6))
    unpartitioned_df = make_dated_df(spark, 305, 310, None)
    table.warehouse.publish(
        table.appended(late_df), append("numbers", unpartitioned_df)
    )

    keys_df = spark.sql("SELECT 7 AS id")
    candidate_partitions = numbers().near(keys_df)
    assert (
        len(candidate_partitions.names) == 4 and candidate_partitions.rows.count() < 60
    )
    assert len(numbers().holding(keys_df, ["id"]).names) == 2

    table = numbers()
    rows_before = to_multiset(numbers().rows)
    deletion, deleted_df = table.taken_out(
        spark.sql("SELECT explode(array(7, 301, 306, NULL)) AS id"), ["id"]
    )
    table.warehouse.publish(deletion)
    assert values(deleted_df, "id") == [7, 7, 301, 306]
    assert (
        to_multiset(numbers().rows) + to_multiset(deleted_df) == rows_before
        and len(table.names - numbers().names) == 4
    )
    for key in (8, 302, 307):
        assert key in values(numbers().near(spark.range(key, key + 1)).rows, "id")


def test_compaction_skips_compacted_months_and_defers_until_small_loads_reach_threshold(
    spark, numbers, out
):
    def count_rows_written_by_compaction(*loads: tuple[int, int, int]) -> int:
        for start, end, month in loads:
            table = numbers()
            table.warehouse.publish(
                table.appended(make_dated_df(spark, start, end, date(2024, month, 5)))
            )
        table = numbers()
        rows_before = to_multiset(numbers().rows)
        written_before = count_rows_written(out, "numbers")
        table.warehouse.publish(*table.compacted(min_share=0.2))
        assert to_multiset(numbers().rows) == rows_before
        return count_rows_written(out, "numbers") - written_before

    assert count_rows_written_by_compaction((0, 200, 1)) == 0
    assert (
        count_rows_written_by_compaction((200, 300, 2), (300, 305, 1), (305, 310, 1))
        == 10
    )
    assert count_rows_written_by_compaction() == 0
    assert count_rows_written_by_compaction((310, 340, 2)) == 130
    assert (
        count_rows_written_by_compaction((340, 400, 2)) == 190
        and len(numbers().names) == 16 + 1 + 16
    )
    for key in (7, 303, 399):
        assert key in values(numbers().near(spark.range(key, key + 1)).rows, "id")


def test_sync_writes_only_changed_keys(spark, numbers, out):
    initial_df = make_dated_df(spark, 0, 200, date(2024, 1, 5))
    updated_df = update_where(
        make_dated_df(spark, 1, 201, date(2024, 1, 5)),
        F.col("id") == 9,
        {"day": F.lit(None)},
    )
    for snapshot_df in (initial_df, updated_df, updated_df):
        table = numbers()
        table.warehouse.publish(*table.made_equal_to(snapshot_df))
        assert to_multiset(numbers().rows) == to_multiset(snapshot_df)
    assert count_rows_written(out, "numbers") < 250


@pytest.mark.parametrize(
    "key", ["id", "7L", "CAST(NULL AS bigint)"], ids=["distinct", "hot", "null"]
)
def test_large_change_respects_per_task_write_limit(
    spark, numbers, out, monkeypatch, key
):
    monkeypatch.setattr(partitions, "VALUES_PER_TASK", 200)
    df = make_dated_df(spark, 0, 600, date(2024, 1, 5)).selectExpr(
        f"{key} AS id", "day", "id AS serial"
    )
    for build_change in [
        lambda table: table.starting_from(lambda: df.where("serial < 300")).deleted(
            F.col("serial") == 0
        ),
        lambda table: table.appended(df.where("serial >= 300")),
        lambda table: table.deleted(F.col("serial") % 10 == 0),
    ]:
        table = numbers()
        table.warehouse.publish(build_change(table))
        assert max_values_per_task(out, "numbers") <= 200
    expected_df = df.where("serial % 10 != 0")
    assert to_multiset(numbers().rows) == to_multiset(expected_df)
    assert to_multiset(
        numbers().near(spark.range(7, 8)).rows.where("id = 7")
    ) == to_multiset(expected_df.where("id = 7"))


def test_full_rewrite_scales_task_count_to_new_table_size(
    spark, numbers, out, monkeypatch
):
    monkeypatch.setattr(partitions, "VALUES_PER_TASK", 200)
    for n_rows in (100, 1000):
        table = numbers()
        df = make_dated_df(spark, 0, n_rows, date(2024, 1, 5))
        table.warehouse.publish(table.laid_out(df))
        assert max_values_per_task(out, "numbers") <= 200
        assert to_multiset(numbers().rows) == to_multiset(df)


def test_update_enforces_not_null_constraints(spark, numbers):
    table_definition = Table(
        "numbers", {"id": "bigint", "day": "date"}, required=("day",)
    )
    create_table(
        numbers().warehouse,
        table_definition,
        make_dated_df(spark, 0, 5, date(2024, 1, 5)),
    )
    table = numbers()
    table.warehouse.publish(table.deleted(F.col("id") == 0))
    selection = numbers().where(F.col("id") == 1)
    with pytest.raises(Exception, match="day must not be null"):
        selection.warehouse.publish(
            selection.replaced_by(
                update_where(selection.rows, F.lit(True), {"day": F.lit(None)})
            )
        )


def test_correct_policy_rewrites_only_affected_file(spark, tables, out, published):
    rows = [
        {"num_poliza": i // 2, "p_intermediacion": 50, "modif_source": "first"}
        for i in range(300)
    ]
    data_dir = tables(cartera=rows)
    correct_policy(spark, data_dir, out, policy=1, active=True)
    files_before = set(published("cartera").inputFiles())
    assert values(
        correct_policy(spark, data_dir, out, policy=7, share=0), "num_poliza"
    ) == [7, 7]
    fixed_df = fix_zero_shares(spark, data_dir, out, source="first")
    assert (
        fixed_df.count(),
        values(fixed_df.where("updated"), "num_poliza", "p_intermediacion"),
    ) == (300, [(7, 100)] * 2)
    assert (
        len(files_before),
        len(files_before - set(published("cartera").inputFiles())),
    ) == (16, 1)


def test_reload_writes_only_new_rows_and_partitions_with_resent_keys(
    spark, tables, out, published
):
    data_dir = tables(
        movimiento_recibos=[
            receipt(n, fecha_datos=date(2024, 1 + n % 2, 1)) for n in range(300)
        ]
    )
    reload_receipts(spark, data_dir, out)
    early_collection = {
        "estadoreg": "ENV_ORDER",
        "situacion_recibo": "12",
        "batchname": "second",
    }
    load_dir = tables(
        movimiento_recibos=[
            receipt(5, id=901, batchname="second"),
            receipt(900, id=902, **early_collection),
        ]
    )
    write_counts = []
    for _ in range(2):
        reloaded_df = reload_receipts(
            spark, data_dir, out, load=f"{load_dir}/movimiento_recibos.parquet"
        )
        assert values(reloaded_df, "id", "origen") == [
            (n, "HIST") for n in range(1, 301) if n != 6
        ] + [
            (901, "LOAD"),
            (902, "LOAD"),
        ]
        write_counts.append(count_rows_written(out, "movimiento_recibos") - 300)
    assert write_counts[0] == write_counts[1] < 40
    assert values(published(RELOAD_COUNTS_TABLE), "n_deleted", "n_appended") == [
        (0, 0),
        (1, 2),
    ]

    flagged_df = hold_collected_before_issued(spark, data_dir, out)
    assert (flagged_df.count(), values(flagged_df.where("held"), "id")) == (301, [902])
    assert count_rows_written(out, "movimiento_recibos") - 300 == write_counts[0] + 2

    rows_before = to_multiset(published("movimiento_recibos"))
    compaction_summary = values(lay_out_tables(spark, data_dir, out))
    assert compaction_summary == [
        ("movimiento_recibos", 17, 16),
        ("movimiento_recibos_hist", 3, 1),
    ]
    assert to_multiset(published("movimiento_recibos")) == rows_before


def test_receipt_versions_are_relinked_only_for_incoming_keys(spark, tables, out):
    def make_version(policy: int, line_id: int) -> dict:
        return {
            **make_feed_line("RECIBOS", id_poliza=policy, id_recibo="r", vers_recibo=1),
            "id": line_id,
        }

    lines = [make_version(i % 200, 10 * i) for i in range(250)]
    write_counts = []
    for new_lines in ([], [], [make_version(3, 35), make_version(120, 5000)]):
        result_df = archive_receipt_versions(
            spark, tables(lineas_fichero=lines + new_lines), out
        )
        write_counts.append(
            count_rows_written(out, "receipt_versions", "receipt_versions_hist")
            - sum(write_counts)
        )
    assert write_counts[:2] == [250, 0] and write_counts[2] < 50
    version_links = values(
        result_df.where("id_poliza IN ('3', '120')"), "line_id", "id_proceso"
    )
    assert version_links == [
        (30, 35),
        (35, 2030),
        (1200, 5000),
        (2030, None),
        (5000, None),
    ]
