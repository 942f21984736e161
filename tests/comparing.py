"""Compare the columns, types and rows of a Spark result with those of a reference SQL query run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from corretaje.sources.schemas import TABLES


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_result(result_df: DataFrame, reference_sql: str, data_dir: str) -> int:
    """Assert that `result_df` matches the result of `reference_sql`, and return the row count."""
    with open_tables(data_dir) as connection:
        connection.from_arrow(result_df.toArrow()).create("actual")
        connection.execute(f"CREATE TABLE expected AS {reference_sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        if "DOUBLE" in map(str, actual.types):
            approx_rows = [
                pytest.approx(row, rel=1e-9, abs=1e-6)
                for row in _index_by_key(expected).values()
            ]
            assert list(_index_by_key(actual).items()) == list(
                zip(_index_by_key(expected), approx_rows)
            )
        else:
            extra_rows = connection.sql(
                "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
            ).fetchall()
            missing_rows = connection.sql(
                "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
            ).fetchall()
            assert (
                not extra_rows + missing_rows
            ), f"surplus: {extra_rows[:3]}\nmissing: {missing_rows[:3]}"
        return len(actual)


def _index_by_key(table: duckdb.DuckDBPyRelation) -> dict:
    rows = table.order("1").fetchall()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}
