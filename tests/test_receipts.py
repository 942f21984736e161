from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from corretaje.operators.search import SearchCriteria
from corretaje.plans.receipts import queries
from corretaje.sources.schemas import RECEIPTS, SchemaError
from tests.building import receipt, values


def test_reloading_batch_overwrites_its_rows_in_both_tables(
    spark, tables, out, published
):
    incomplete_receipt = receipt(2, cod_operacion="215x", cod_aval=None)
    initial_rows = [
        receipt(1),
        receipt(1, estadoreg="ERROR"),
        incomplete_receipt,
        receipt(3, batchname="other"),
    ]
    assert values(
        queries.validate_receipt_loads(
            spark, tables(movimiento_recibos=initial_rows), out
        )
    ) == [
        ("file", 3, 1, 1, 1, 10),
        ("other", 1, 0, 0, 1, 10),
    ]
    assert values(published(queries.NOT_VALIDATED_TABLE), "id", "reason") == [
        (3, "missing cod_aval, num_poliza")
    ]
    assert published(queries.HISTORY_TABLE).columns == RECEIPTS.columns

    queries.validate_receipt_loads(
        spark, tables(movimiento_recibos=[receipt(2, id=9)]), out
    )
    assert values(published(queries.HISTORY_TABLE), "id") == [4, 9]
    assert published(queries.NOT_VALIDATED_TABLE).isEmpty()


def test_column_type_mismatch_raises_schema_error(spark, tables, out):
    path = Path(tables(), "movimiento_recibos.parquet")
    arrow_table = pq.read_table(path)
    pq.write_table(
        arrow_table.drop_columns("idpais").append_column(
            "idpais", arrow_table["iddivisa"]
        ),
        path,
    )
    with pytest.raises(SchemaError, match="idpais is string, expected int"):
        queries.validate_receipt_loads(spark, str(path.parent), out)


def test_reload_reports_deleted_and_appended_counts(spark, tables, out, published):
    history_rows = [receipt(1), receipt(1), receipt(2), receipt(3, cod_aval=None)]
    incoming_rows = [
        {**row, "createdate": datetime(2024, 10, 1)}
        for row in (receipt(1), receipt(3, cod_aval=None), receipt(4))
    ]
    reloaded_df = queries.reload_receipts(
        spark, tables(movimiento_recibos=history_rows + incoming_rows), out
    )
    assert values(reloaded_df, "id") == [3, 4, 5, 6, 7]
    assert values(
        published(queries.RELOAD_COUNTS_TABLE), "n_deleted", "n_appended"
    ) == [(2, 3)]


def test_receipt_search_accepts_custom_criteria(spark, tables):
    data_dir = tables(
        movimiento_recibos=[
            receipt(1, nombre_empresa="a\nb"),
            receipt(2, nombre_empresa="ab"),
            receipt(3),
        ]
    )
    searches = {
        "name": SearchCriteria(like={"nombre_empresa": "a_b"}),
        "number": SearchCriteria(after={"num_recibo": 0}, among={"id": [1, 3]}),
    }
    matches_df = queries.receipt_search(spark, data_dir, searches=searches)
    assert values(matches_df, "busqueda", "id") == [
        ("name", 1),
        ("number", 1),
        ("number", 3),
    ]


def test_saved_model_meets_auc_threshold_on_holdout_receipts(
    spark, sample, out, published
):
    predictions = queries.late_collection_model(spark, sample, out).collect()
    late_scores = [row.p_late for row in predictions if row.late]
    on_time_scores = sorted(row.p_late for row in predictions if not row.late)
    u_statistic = (
        sum(
            bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score)
            for score in late_scores
        )
        / 2
    )
    auc = u_statistic / (len(late_scores) * len(on_time_scores))
    assert auc >= 0.7

    [metrics] = published(queries.LATE_QUALITY_TABLE).collect()
    assert metrics.n_receipts == len(predictions)
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert PipelineModel.load(metrics.model).stages


@pytest.mark.parametrize(
    "history", [[], [5], [5, 60, 60]], ids=["none", "one_label", "both_labels"]
)
def test_model_scores_unseen_values_without_label_leakage(spark, tables, history):
    def make_collected_receipt(issue_date: date, days: int, **overrides) -> dict:
        return receipt(
            1,
            fecha_emision=issue_date,
            fecha_cobro=issue_date + timedelta(days),
            **overrides
        )

    unseen_values = {
        "cod_operacion": None,
        "iddivisa": "XXX",
        "importe_total_recibo": Decimal(-5),
    }
    holdout_rows = [
        make_collected_receipt(date(2024, 4, 1), days, **unseen_values)
        for days in (30, 31)
    ]
    data_dir = tables(
        movimiento_recibos=holdout_rows
        + [make_collected_receipt(date(2024, 3, 31), days) for days in history]
    )
    (_, first_late, first_score), (_, second_late, second_score) = values(
        queries.late_collection_model(spark, data_dir)
    )
    assert (first_late, second_late) == (False, True)
    assert 0 < first_score == second_score < 1
