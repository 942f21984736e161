import csv
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corretaje.functions.dates import Month
from corretaje.plans.commissions import queries, statistics
from corretaje.plans.commissions.reports import RESULT_COLUMNS
from corretaje.registry import QUERIES
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import SchemaError
from corretaje.sources.warehouse import Warehouse
from tests.building import to_multiset, make_feed_line, make_period, values

JULY = Month(2024, 7)
AUGUST = Month(2024, 8)
SEPTEMBER = Month(2024, 9)
CALENDAR = [make_period(1, JULY), make_period(2, AUGUST)]

PERIOD_NAME_FILTER = "periodo IN ('Julio 2024', 'Septiembre 2024')"
MONTH_FILTERS = {
    **dict.fromkeys(
        ["premium_commissions", "other_concepts", "service_income"], PERIOD_NAME_FILTER
    ),
    **dict.fromkeys(["settlement_headers", "settlement_lines"], PERIOD_NAME_FILTER),
    "direct_channel": "trunc(fecha_datos, 'month') IN ('2024-07-01', '2024-09-01')",
    "diagnose_receipts": "trunc(fecha_datos, 'month') IN ('2024-07-01', '2024-09-01')",
    "uncredited_transactions": "trunc(fechadatos, 'month') IN ('2024-07-01', '2024-09-01')",
}


@pytest.mark.parametrize("name", MONTH_FILTERS)
def test_report_filters_by_month(spark, scrambled, for_each_name, name):
    def check(name):
        filtered_rows = to_multiset(
            QUERIES[name](spark, scrambled, months=[JULY, SEPTEMBER])
        )
        assert filtered_rows
        assert filtered_rows == to_multiset(
            QUERIES[name](spark, scrambled).where(MONTH_FILTERS[name])
        )

    for_each_name(check)


def test_month_filter_is_pushed_down_to_credits_scan(spark, sample, capsys):
    queries.premium_commissions(spark, sample, months=[JULY]).explain("formatted")
    assert any(
        "PushedFilters" in line and "EqualTo(periodseq" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_month_end_close_writes_six_reports_and_preserves_other_months(
    spark, tiny, out
):
    queries.month_end_close(spark, tiny, out, month=AUGUST)
    august_partition = Warehouse(spark, out).folders("close_premium_commissions")[
        "2024-08"
    ]
    control_df = queries.month_end_close(spark, tiny, out, month=SEPTEMBER)
    warehouse = Warehouse(spark, out)
    assert warehouse.folders("close_premium_commissions")["2024-08"] == august_partition
    assert control_df.count() == 6
    for tab in values(control_df, "tab"):
        assert to_multiset(warehouse.read(f"close_{tab}", ["2024-09"])) == to_multiset(
            QUERIES[tab](spark, tiny, months=[SEPTEMBER])
        )


def test_month_end_close_raises_on_missing_column(spark, tables, out):
    parquet_path = Path(tables(), "cartera.parquet")
    pq.write_table(pq.read_table(parquet_path).drop_columns("activo"), parquet_path)
    with pytest.raises(SchemaError, match="activo is missing"):
        queries.month_end_close(spark, str(parquet_path.parent), out)


def test_freeze_overwrites_only_selected_months(spark, tables, out, published):
    initial_dir = tables(
        catalogo=CALENDAR, cs_credit=[{"periodseq": 1}, {"periodseq": 2}]
    )
    queries.freeze_commission_results(spark, initial_dir, out)
    updated_dir = tables(
        catalogo=CALENDAR,
        cs_credit=[{"creditseq": 3, "periodseq": 1}, {"creditseq": 4, "periodseq": 2}],
    )
    assert values(
        queries.freeze_commission_results(spark, updated_dir, out, months=[AUGUST]),
        "creditseq",
    ) == [1, 4]
    no_credits_dir = tables(catalogo=CALENDAR)
    assert values(
        queries.freeze_commission_results(spark, no_credits_dir, out, months=[JULY]),
        "creditseq",
    ) == [4]
    assert published(queries.RESULTS_TABLE).columns == RESULT_COLUMNS


def test_freeze_rejects_null_credit_key(spark, tables, out):
    with pytest.raises(Exception, match="creditseq must not be null"):
        queries.freeze_commission_results(
            spark, tables(catalogo=CALENDAR, cs_credit=[{"creditseq": None}]), out
        )
    assert list(Warehouse(spark, out)) == []


def test_csv_export_round_trips_special_characters(spark, tables, out):
    # Synthetic policyholder names that cover CSV quoting, escaping and encoding edge cases.
    holders = [
        " a ",
        '"b";c',
        "d\ne",
        "f\r\ng",
        "h\ri",
        "\\",
        '\\"',
        "#ñ😀",
        "\ufeffj",
        "NULL",
        '""',
        "\t",
        "k" * 9000,
    ]
    data_dir = tables(
        catalogo=CALENDAR,
        cs_salestransaction=[
            {"genericattribute15": holder, "value": Decimal("-0.004")}
            for holder in holders
        ],
        cs_credit=[
            {
                "salestransactionseq": n,
                "genericnumber1": Decimal("0.00005"),
                "genericnumber3": Decimal("-1234.565"),
            }
            for n in range(1, len(holders) + 1)
        ],
    )
    exported_df = queries.export_commission_sheets(spark, data_dir, out)
    assert values(exported_df, "creditseq", "tomador") == list(enumerate(holders, 1))
    assert set(values(exported_df, "imp_total", "por_comision", "imp_comision")) == {
        ("0,00", "0,0001", "-1234,57")
    }

    [csv_path] = Path(out, queries.SHEETS_TABLE, "period=Julio_2024").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(
            row["tomador"] for row in csv.DictReader(csv_file, delimiter=";")
        ) == sorted(holders)


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (queries.other_concepts, "CD_SP_GastosAgencia"),
        (queries.service_income, "CD_SP_Ingresos_Servicios"),
    ],
)
def test_soft_deleted_currency_version_duplicates_rows_unless_excluded(
    spark, tables, query, rule
):
    currency = {"seq": 9, "tipo": "UNITTYPE"}
    catalog = [*CALENDAR, currency, {**currency, "removedate": date(2022, 1, 1)}]
    data_dir = tables(
        catalogo=catalog, cs_credit=[{"name": rule, "unittypeforvalue": 9}]
    )
    assert query(spark, data_dir).count() == 2
    assert query(spark, data_dir, live_currencies=True).count() == 1


def test_points_6m_with_default_and_corrected_rules(spark, tables):
    def credit(points, product="11_01", policy="sound"):
        return {
            "value": Decimal(points),
            "genericattribute3": product,
            "genericattribute5": policy,
        }

    def detail(position_name, points, compensation_date, concept=""):
        fields = {
            "concepto": concept,
            "puntos": points,
            "fecha_compensacion": compensation_date,
        }
        return make_feed_line(
            "PUNTOS", positionname=position_name, producto="11_01", **fields
        )

    data_dir = tables(
        catalogo=[
            make_period(1, JULY),
            make_period(2, AUGUST, fec_pre_cie=date(2024, 9, 3)),
        ],
        cs_position=[{"name": "credited"}, {"name": "uncredited"}],
        cs_credit=[
            credit(1),
            credit(2, policy=None),
            credit(4, policy="lapsing"),
            credit(8, product="37X1"),
            credit(16, product="04_83"),
        ],
        lineas_fichero=[
            make_feed_line(
                "POLIZAS",
                cod_ramo=11,
                num_poliza="lapsing",
                fec_inic_movim=20240903,
                fec_prev_prox_red=20250101,
            ),
            detail("credited", 100, 20240201),
            detail("credited", 10, 20240831, "NMPRODUC"),
            detail("credited", 1000, 20240131),
            detail("credited", 1000, 20240901),
            detail("uncredited", 7, 20240701),
        ],
    )

    def get_august_points(**options):
        points_df = queries.points_6m(spark, data_dir, **options).where(
            "end_date = '2024-08-01'"
        )
        return values(points_df, "positionname", "credit_points", "detail_points")

    assert get_august_points() == [("credited", 1, 90), ("uncredited", 0, 0)]
    assert get_august_points(corrected=True) == [
        ("credited", 3, 100),
        ("uncredited", 0, 7),
    ]


def large_credits_df(spark):
    """Generate enough credits to trigger sketch compression, skewed so that one agent has a third of the rows."""
    row_id = F.col("id")
    return spark.range(0, 600_000, numPartitions=8).select(
        (row_id % 2).alias("periodseq"),
        F.when(row_id % 3 == 0, 0)
        .otherwise(F.floor(F.log2(row_id + 1)))
        .alias("positionseq"),
        F.lit("CD_SP_Comision_Emision").alias("name"),
        (F.xxhash64(row_id) % 100_000).cast("string").alias("genericattribute5"),
        (F.xxhash64(row_id) % 1_000_000 / 1000)
        .cast("decimal(25,10)")
        .alias("genericnumber3"),
    )


@pytest.fixture(params=["scrambled", "many"])
def credits(request, spark, scrambled):
    return (
        large_credits_df(spark)
        if request.param == "many"
        else BackOffice(spark, scrambled).credits
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(credits):
    amounts_by_group = defaultdict(list)
    commissions_df = (
        statistics.filter_commissions(credits)
        .select("periodseq", "tpo_comision", "imp_comision")
        .dropna()
    )
    for row in commissions_df.toArrow().to_pylist():
        amounts_by_group[row["periodseq"], row["tpo_comision"]].append(
            row["imp_comision"]
        )
    estimates = statistics.estimate_amount_quantiles(credits).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = sorted(amounts_by_group[row.periodseq, row.tpo_comision])
        assert (row.n_credits, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.002 * len(amounts) + 1
        for name, quantile in statistics.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_approx_policy_counts_are_within_five_percent(credits):
    grouping_sets = [["positionseq"], ["periodseq"], []]
    grouped = credits.dropna(subset="genericattribute5").groupingSets(
        grouping_sets, "positionseq", "periodseq"
    )
    exact_counts = {
        row[:2]: row[2:]
        for row in grouped.agg(
            F.count("*"), F.count_distinct("genericattribute5")
        ).collect()
    }
    estimates = statistics.estimate_policy_counts(credits).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_credits, n_policies = exact_counts[row.positionseq, row.periodseq]
        assert row.n_credits == n_credits
        assert row.approx_policies == pytest.approx(n_policies, rel=0.05)


def test_estimates_handle_empty_input(spark, empty):
    assert values(queries.approx_policies_per_agent(spark, empty)) == [
        ("ALL", None, None, 0, 0)
    ]
    assert queries.commission_quantiles(spark, empty).isEmpty()


def test_reexport_overwrites_sheets_and_preserves_other_files(spark, tables, out):
    def read_credit_ids_by_file() -> dict[str, list[str]]:
        csv_paths = Path(out, queries.SHEETS_TABLE).rglob("*.csv")
        readers = {
            path: csv.DictReader(path.read_text().splitlines(), delimiter=";")
            for path in csv_paths
        }
        return {
            f"{path.parent.name}/{path.name}": [row["creditseq"] for row in rows]
            for path, rows in readers.items()
        }

    queries.export_commission_sheets(
        spark, tables(catalogo=CALENDAR, cs_credit=[{}, {"periodseq": 2}]), out
    )
    (
        notes_path := Path(out, queries.SHEETS_TABLE, "period=Julio_2024", "notes.txt")
    ).write_text("checked")
    updated_dir = tables(catalogo=CALENDAR, cs_credit=[{"creditseq": 7}])
    assert values(
        queries.export_commission_sheets(spark, updated_dir, out, months=[JULY]),
        "creditseq",
    ) == [7]
    assert read_credit_ids_by_file() == {
        "period=Julio_2024/sheet-00000.csv": ["7"],
        "period=Agosto_2024/sheet-00000.csv": ["2"],
    }
    assert values(
        queries.export_commission_sheets(spark, updated_dir, out), "creditseq"
    ) == [7]
    assert read_credit_ids_by_file() == {
        "period=Julio_2024/sheet-00000.csv": ["7"],
        "period=Agosto_2024/sheet-00000.csv": [],
    }
    assert notes_path.read_text() == "checked"
