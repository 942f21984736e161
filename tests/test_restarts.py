"""Tests that jobs recover from a failure before publishing and are idempotent when rerun afterwards."""

import inspect

import pytest
from pyspark import TaskContext

from corretaje.operators.ordering import add_row_number
from corretaje.registry import QUERIES, get_entry_points
from corretaje.sources.schemas import TABLES
from corretaje.sources.warehouse import Warehouse, append
from corretaje.statements import get_sql_statement
from corretaje.streaming import queries as streams
from tests.building import to_multiset, values
from tests.comparing import assert_same_result


def runs_with_defaults(query) -> bool:
    params = dict(list(inspect.signature(query).parameters.items())[2:])
    return "out_dir" in params and all(
        param.default is not param.empty for param in params.values()
    )


# These jobs are tested separately: they publish at most backups, save a new model on every run, or write plain files.
EXCLUDED_JOBS = (
    "preview_purge",
    "snapshot_backup",
    "late_collection_model",
    "export_commission_sheets",
)
EXCLUDED_JOBS += tuple(get_entry_points(streams))

JOBS = [
    name
    for name, query in QUERIES.items()
    if runs_with_defaults(query) and name not in EXCLUDED_JOBS
]


def is_preparation(table: str) -> bool:
    """Return whether this is a backup or manual-fix table, which jobs publish before their main write."""
    return "_bkp_" in table or table.endswith("_hand_fixed")


def read_all_tables(spark, out_dir: str) -> dict:
    warehouse = Warehouse(spark, out_dir)
    return {table: to_multiset(warehouse.read(table)) for table in warehouse}


def assert_restart_is_idempotent(job, spark, data_dir: str, out_dir: str) -> None:
    with pytest.raises(Exception, match="stopped on purpose"):
        job(spark, data_dir, out_dir)
    assert all(is_preparation(table) for table in Warehouse(spark, out_dir))

    result_df = job(spark, data_dir, out_dir)
    if statement := get_sql_statement(job):
        assert_same_result(result_df, statement, data_dir)
    first_run_tables = read_all_tables(spark, out_dir)
    for table in first_run_tables.keys() & TABLES.keys():
        assert Warehouse(spark, out_dir).read(table).dtypes == list(
            TABLES[table].types.items()
        )

    job(spark, data_dir, out_dir)
    assert read_all_tables(spark, out_dir) == first_run_tables


@pytest.mark.parametrize("name", JOBS)
def test_job_publishes_atomically_and_is_idempotent(
    spark, tiny, out, stop_once, for_each_name, name
):
    stop_once(
        lambda manifest: not all(map(is_preparation, manifest["tables"])),
        published=False,
    )
    for_each_name(
        lambda name: assert_restart_is_idempotent(
            QUERIES[name], spark, tiny, f"{out}/{name}"
        )
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, out, settings):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped on purpose")

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_number(
        inject_task_failure(spark.range(0, 3000, 3, numPartitions=4)), ["id"], "n"
    )
    published_df = Warehouse(spark, out).publish(
        append("numbers", inject_task_failure(numbered_df))
    )["numbers"]
    assert values(published_df) == [(3 * i, i + 1) for i in range(1000)]
