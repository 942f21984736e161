from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corretaje.functions.fields import read_integer
from corretaje.operators import maintenance
from corretaje.sources.back_office import BackOffice
from corretaje.sources.feeds import split_records
from corretaje.sources.schemas import PORTFOLIO, SchemaError, Table
from corretaje.sources.warehouse import (
    ConcurrentChangeError,
    Warehouse,
    append,
    replace,
    replace_parts,
)
from corretaje.sources.workspace import (
    materialize,
    materialized,
    new_temp_path,
    short_lived_tables,
)
from tests.building import values

DAY = date(2024, 11, 5)


@pytest.fixture
def warehouse(spark, out) -> Warehouse:
    return Warehouse(spark, out)


def with_failing_column(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") < 2, F.col("id")).otherwise(
            F.raise_error("failed on purpose")
        ),
    )


def test_publish_is_atomic(spark, warehouse, published):
    warehouse.publish(replace("a", spark.range(1)), replace("b", spark.range(1)))
    with pytest.raises(Exception, match="failed on purpose"):
        warehouse.publish(
            replace("a", spark.range(5)),
            append("b", with_failing_column(spark.range(5))),
        )
    assert values(published("a"), "id") == values(published("b"), "id") == [0]


def test_table_can_be_overwritten_by_query_on_itself(spark, warehouse):
    warehouse.publish(replace("a", spark.range(3)))
    original_df = warehouse.read("a")
    warehouse.publish(replace("a", original_df.where("id > 0")))
    assert values(warehouse.read("a"), "id") == [1, 2]
    assert values(original_df, "id") == [0, 1, 2]


def test_publish_fails_on_concurrent_change(spark, out, warehouse, published):
    Warehouse(spark, out).publish(replace("a", spark.range(1)))
    with pytest.raises(ConcurrentChangeError):
        warehouse.publish(replace("a", spark.range(2)))
    assert values(published("a"), "id") == [0]


def test_replace_parts_overwrites_or_empties_only_listed_partitions(spark, warehouse):
    warehouse.publish(replace_parts("a", spark.range(6), F.col("id") % 3, None))
    untouched_path = warehouse.folders("a")["0"]
    warehouse.publish(
        replace_parts("a", spark.range(10, 11), F.col("id") % 3, ["1", "2"])
    )
    assert values(warehouse.read("a"), "id") == [0, 3, 10]
    assert warehouse.folders("a")["0"] == untouched_path


def test_note_columns_are_returned_but_excluded_from_table_schema(spark, warehouse):
    written_dfs = warehouse.publish(
        replace("a", spark.range(1).withColumn("new", F.lit(True)), notes=["new"])
    )
    assert written_dfs["a"].columns == ["id", "new"]
    assert warehouse.read("a").columns == ["id"]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish(replace("a", spark.range(1)))
    with pytest.raises(SchemaError):
        warehouse.publish(append("a", spark.range(1).toDF("other")))


@pytest.mark.parametrize("by_key", [True, False])
def test_delete_rewrites_only_affected_partitions(spark, warehouse, by_key):
    warehouse.publish(
        append("a", spark.range(0, 2), part="old"),
        append("a", spark.range(2, 4), part="recent"),
    )
    paths_before = warehouse.folders("a")
    if by_key:
        warehouse.publish(
            *maintenance.delete_keys(warehouse, ["a"], spark.range(3, 5), ["id"])
        )
    else:
        warehouse.publish(maintenance.delete_rows(warehouse, "a", F.col("id") > 2)[0])
    assert values(warehouse.read("a"), "id") == [0, 1, 2]
    assert warehouse.folders("a")["old"] == paths_before["old"]
    assert warehouse.folders("a")["recent"] != paths_before["recent"]


def test_backup_runs_once_per_day_ignoring_failed_attempts(spark, warehouse):
    with pytest.raises(Exception, match="failed on purpose"):
        maintenance.back_up_tables(
            warehouse, {"a": with_failing_column(spark.range(5))}, DAY
        )
    with pytest.raises(LookupError):
        maintenance.restore_table(warehouse, "a", DAY)
    assert maintenance.back_up_tables(warehouse, {"a": spark.range(2)}, DAY) == ["a"]
    assert maintenance.back_up_tables(warehouse, {"a": spark.range(9)}, DAY) == []
    assert list(warehouse) == ["a_bkp_20241105"]
    assert values(maintenance.restore_table(warehouse, "a", DAY), "id") == [0, 1]


def test_create_table_rejects_nulls_and_type_mismatches(spark, warehouse):
    table = Table("a", {"id": "bigint"}, required=("id",))
    with pytest.raises(Exception, match="id must not be null"):
        maintenance.create_table(
            warehouse,
            table,
            spark.range(3).select(F.nullif("id", F.lit(1)).alias("id")),
        )
    with pytest.raises(SchemaError, match="id is int"):
        maintenance.create_table(
            warehouse, table, spark.range(3).select(F.col("id").cast("int"))
        )
    assert "a" not in warehouse


def test_alter_columns_and_append_by_position(spark, warehouse):
    warehouse.publish(replace("a", spark.sql("SELECT 1L AS id, 'text' AS gone")))
    maintenance.alter_columns(
        warehouse, "a", rename={"id": "key"}, drop=["gone"], add={"extra": "int"}
    )
    [partition_path] = warehouse.folders("a").values()
    assert pq.read_schema(next(Path(partition_path).glob("*.parquet"))).names == [
        "key",
        "extra",
    ]

    maintenance.append_by_position(
        warehouse, "a", spark.sql("SELECT 2 AS extra, 3 AS key")
    )
    assert values(warehouse.read("a")) == [(1, None), (2, 3)]
    with pytest.raises(SchemaError, match="2 columns"):
        maintenance.append_by_position(warehouse, "a", spark.range(1))
    for invalid_change in (
        {"drop": ["gone"]},
        {"add": {"key": "int"}},
        {"rename": {"key": "extra"}},
    ):
        with pytest.raises(SchemaError):
            maintenance.alter_columns(warehouse, "a", **invalid_change)


def test_not_null_constraint_survives_rename_and_restore(
    spark, out, warehouse, published
):
    table = Table("a", {"id": "bigint", "note": "string"}, required=("id",))
    maintenance.create_table(
        warehouse, table, spark.sql("SELECT 1L AS id, 'text' AS note")
    )
    maintenance.alter_columns(warehouse, "a", rename={"id": "iddoc"}, add={"id": "int"})
    maintenance.back_up_tables(warehouse, {"a": warehouse.read("a")}, DAY)
    maintenance.restore_table(warehouse, "a", DAY)

    reopened = Warehouse(spark, out)
    maintenance.append_by_position(
        reopened, "a", spark.sql("SELECT 2 AS x, NULL AS y, NULL AS z")
    )
    with pytest.raises(Exception, match="iddoc must not be null"):
        maintenance.append_by_position(
            reopened, "a", spark.sql("SELECT NULL AS x, 'text' AS y, 3 AS z")
        )
    assert values(published("a"), "iddoc") == [1, 2]


def test_published_table_takes_precedence_over_extract(spark, tables, out):
    data_dir = tables(cartera=[{"num_poliza": 1}, {"num_poliza": 2}])
    office = BackOffice(spark, data_dir, out)
    office.warehouse.publish(
        replace(PORTFOLIO.name, office.portfolio.where("num_poliza = 1"))
    )
    assert values(BackOffice(spark, data_dir, out).portfolio, "num_poliza") == [1]
    assert values(BackOffice(spark, data_dir).portfolio, "num_poliza") == [1, 2]

    in_place = BackOffice(spark, data_dir, data_dir)
    in_place.warehouse.publish(
        replace(PORTFOLIO.name, in_place.portfolio.where("num_poliza = 2"))
    )
    assert values(BackOffice(spark, data_dir).portfolio, "num_poliza") == [2]


def test_split_records_splits_on_every_separator(spark):
    lines_df = spark.sql(
        """SELECT explode(array('a|.|.7|.extra', '"b|.c"', '', NULL)) AS linea"""
    )
    records_df = split_records(
        lines_df, {"x": None, "y": None, "n": read_integer}, separator="|."
    )
    assert values(records_df, "x", "y", "n") == [
        (None, None, None),
        ("", None, None),
        ('"b', 'c"', None),
        ("a", "", 7),
    ]


def make_stub_session(spark, master: str, conf: dict) -> SimpleNamespace:
    """Return a SparkSession stub with the given master and configuration."""
    context = {
        "applicationId": "app",
        "master": master,
        "getCheckpointDir": lambda: None,
    }
    context = SimpleNamespace(**context, _jsc=spark.sparkContext._jsc)
    return SimpleNamespace(sparkContext=context, conf=conf, _jvm=spark._jvm)


def test_temp_path_does_not_fall_back_to_local_dir_on_cluster(spark, tmp_path):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(
            make_stub_session(
                spark, "yarn", {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
            ),
            "step",
        )
    assert new_temp_path(
        make_stub_session(spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}),
        "step",
    )


@pytest.mark.parametrize("chosen", ["spark.checkpoint.dir", "spark.sql.warehouse.dir"])
def test_temp_path_uses_checkpoint_dir_or_falls_back_to_warehouse_dir(
    spark, tmp_path, chosen
):
    conf = {
        "spark.sql.warehouse.dir": str(tmp_path / "other"),
        chosen: f"{tmp_path}/shared/",
    }
    session = make_stub_session(spark, "local[2]", conf)
    first_path, second_path = (Path(new_temp_path(session, "step")) for _ in range(2))
    assert first_path != second_path
    assert first_path.parent == second_path.parent
    assert first_path.is_relative_to(tmp_path / "shared")


def exists(file: str) -> bool:
    return Path(urlparse(file).path).exists()


def test_materialized_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @materialized
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].select(F.col("id") * 2)

    assert values(double_ids(spark.range(3))) == [(0,), (2,), (4,)]
    assert not any(map(exists, intermediate_dfs[0].inputFiles()))


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_tables():
        temp_files = materialize(outer_df).inputFiles()
        assert all(map(exists, temp_files))
    assert not any(map(exists, temp_files))
    assert materialize(outer_df).count() == 3


def test_reopened_warehouse_reads_latest_version(spark, out, warehouse):
    for n_rows in range(1, 7):
        warehouse.publish(replace("a", spark.range(n_rows).coalesce(1)))
        reopened = Warehouse(spark, out)
        assert reopened.read("a").count() == n_rows
