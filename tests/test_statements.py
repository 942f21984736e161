"""Check that each query with a SQL statement matches that statement's result and has a scalable physical plan."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from corretaje.registry import QUERIES
from corretaje.statements import get_sql_statement
from tests.comparing import assert_same_result

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := get_sql_statement(query))
}

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def assert_scalable(df: DataFrame) -> None:
    assert not UNSCALABLE_OPERATORS.findall(
        df._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_statement(
    spark, dataset, sample, for_each_name, monkeypatch, name
):
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    def check_query(name):
        result_df = QUERIES[name](spark, dataset)
        n_rows = assert_same_result(result_df, STATEMENTS[name], dataset)
        assert_scalable(result_df)
        assert n_rows > 0 or dataset != sample

    if dataset == sample:
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
    for_each_name(check_query)
