"""End-to-end query tests on hand-built rows covering date boundaries, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

from corretaje.functions.dates import Month
from corretaje.registry import QUERIES
from tests.building import make_feed_line, make_period, receipt, values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_validity_interval(start: date, end: date) -> dict:
    return {"effectivestartdate": start, "effectiveenddate": end}


def test_daily_counts_keep_unmatched_days_and_null_dates(spark, tables):
    data_dir = tables(
        movimiento_recibos=[
            receipt(1),
            receipt(1, estadoreg="NO_CARTERA"),
            receipt(2, fecha_datos=None),
        ],
        cs_salestransaction=[{"compensationdate": datetime(2024, 2, 1, 23, 59)}],
        cs_credit=[
            {"salestransactionseq": 1},
            {"salestransactionseq": 9},
            {"salestransactionseq": 1, "name": "other"},
        ],
        catalogo=[make_period(1, Month(2024, 2))],
    )
    assert values(QUERIES["daily_load_reconciliation"](spark, data_dir)) == [
        (None, 1, 0, 1),
        (JANUARY, 2, 1, 0),
        (FEBRUARY, 0, 0, 1),
    ]
    assert values(QUERIES["loads_per_day"](spark, data_dir)) == [
        (None, 1, 0),
        (JANUARY, 2, 1),
    ]
    assert values(QUERIES["credits_per_day"](spark, data_dir)) == [
        (None, 1),
        (FEBRUARY, 1),
    ]


def test_points_window_covers_previous_18_months_and_excludes_current_month(run):
    months = [Month(2022, 12), Month(2023, 1), Month(2024, 6), Month(2024, 7)]
    credits = [
        (1, 1, "01_01"),
        (2, 10, "01_01"),
        (3, 100, "01_01"),
        (4, 1000, "01_01"),
        (3, 5, "04_47"),
        (3, 5, None),
    ]
    result = run(
        "points_18m",
        cs_position=[{"name": "A"}],
        cs_credit=[
            {"periodseq": seq, "value": value, "genericattribute3": product}
            for seq, value, product in credits
        ],
        catalogo=[make_period(seq, month) for seq, month in enumerate(months, 1)],
    )
    assert values(result, "end_date", "points") == list(
        zip((month.first_day for month in months), [0, 1, 11, 110])
    )


def test_lineage_follows_latest_finished_transfer_and_flags_cycles(run):
    finished = [(2, 1), (3, 1), (3, 2), (5, 6), (6, 5), (7, 5), (8, 8)]
    transfers = [
        {"num_poliza": new, "num_pol_o": old, "desc_sit_pol_o": "FINALIZADO"}
        for new, old in finished
    ]
    earlier = {**transfers[0], "num_pol_o": 99, "createdate": datetime(2023, 1, 1)}
    unfinished = {"num_poliza": 4, "num_pol_o": 3, "desc_sit_pol_o": "PENDIENTE"}
    assert values(
        run(
            "policy_transfer_lineage",
            movimiento_polizas=[*transfers, earlier, unfinished],
        )
    ) == [
        (2, 1, 1, 1, False, 2),
        (3, 2, 1, 2, False, 2),
        *((new, old, None, None, True, None) for new, old in finished[3:]),
    ]


def test_rate_preview_keeps_existing_end_date_only_when_field_is_empty(run):
    key = {"num_poliza": 7, "cod_mediador": "0001", "cod_subclave": "0000"}
    lines = [
        make_feed_line("COMESP", **key, modalidad=215, fec_fin=end)
        for end in ("", "20240301", "20240230")
    ]
    result = run(
        "preview_special_rates",
        cartera=[{**key, "idmodalidad": 215, "fecha_fin": FEBRUARY}],
        lineas_fichero=[*lines, make_feed_line("COMESP", **key, modalidad=216)],
    )
    assert values(result, "line_id", "new_fin") == [
        (1, FEBRUARY),
        (2, MARCH),
        (3, None),
    ]


def test_rate_candidates_include_start_date_and_exclude_end_date(run):
    sale = {"productid": "21501", "assignments": [{"positionname": "A"}] * 2}
    plans = [("21501", FEBRUARY), ("215", MARCH), ("21502", MARCH)]
    result = run(
        "rate_candidates",
        cs_salestransaction=[
            {**sale, "compensationdate": datetime(2024, month, 1, 9)}
            for month in (1, 2, 3)
        ],
        plan_comisionamiento=[
            {
                "positionname": "A",
                "idproduct": code,
                **make_validity_interval(JANUARY, end),
            }
            for code, end in plans
        ],
    )
    assert values(result, "salestransactionseq", "fit") == [
        (1, "EXACT"),
        (1, "FAMILY"),
        (2, "FAMILY"),
    ]


def test_clone_rate_plan_is_idempotent_and_skips_sub_keys_with_a_plan(
    spark, tables, out
):
    plans = [("1-0000", "P"), ("1-0000", "P"), ("1-0002", "Q")]
    data_dir = tables(
        plan_comisionamiento=[
            {"positionname": name, "idproduct": product} for name, product in plans
        ],
        modificar_mediador=[
            {"positionname": name}
            for name in ("1-0001", "1-0001", "1-0002", "2-0001", "1", None)
        ],
    )
    for _ in range(2):
        cloned_df = QUERIES["clone_rate_plan"](spark, data_dir, out)
        assert values(cloned_df, "positionname", "idproduct") == sorted(
            [*plans, ("1-0001", "P")]
        )


def test_monthly_counts_aggregate_across_years_and_keep_null_dates(run):
    receipts = [
        receipt(1, fecha_datos=day)
        for day in (JANUARY, date(2023, 1, 31), FEBRUARY, None)
    ]
    result = run("movements_by_month", movimiento_recibos=receipts)
    assert values(result, "mes", "n_rows") == [(None, 1), (1, 2), (2, 1)]


def test_early_collection_puts_whole_movement_on_hold_but_null_keys_do_not_match(
    spark, tables
):
    early_collection = {"estadoreg": "ENV_ORDER", "situacion_recibo": "12"}
    receipts = [
        receipt(1, **early_collection),
        receipt(1, cod_aval=5),
        receipt(1, num_mvto=2),
        receipt(None, **early_collection),
    ]
    data_dir = tables(movimiento_recibos=[*receipts, receipt(None)])
    assert values(
        QUERIES["hold_collected_before_issued"](spark, data_dir),
        "id",
        "estadoreg",
        "is_trigger",
        "held",
    ) == [
        (1, "PTE_EMIS", True, True),
        (2, "PTE_EMIS", False, True),
        (3, None, False, False),
        (4, "PTE_EMIS", True, True),
        (5, None, False, False),
    ]
    assert values(QUERIES["collected_before_issued"](spark, data_dir), "id") == [1, 4]


def test_instalment_status_uses_latest_feed_line(spark, tables):
    records = [
        (1, "PENDIENTE", "20240131", ""),
        (2, "PENDIENTE", "20240201", ""),
        (3, "PENDIENTE", "20230930", ""),
        (3, "PAGADO", "20230930", "20230930"),
        ("", "PENDIENTE", "20230930", ""),
    ]
    field_names = ("id_cuota", "estado", "fecha_pago", "fecha_pago_real")
    data_dir = tables(
        lineas_fichero=[
            make_feed_line("CUOTAS", **dict(zip(field_names, record)))
            for record in records
        ]
    )
    assert values(
        QUERIES["reload_instalments"](spark, data_dir), "id_cuota", "estado", "overdue"
    ) == [
        (1, "PENDIENTE", True),
        (2, "PENDIENTE", False),
        (3, "PTE_PAGO", False),
    ]
    assert values(QUERIES["overdue_instalments"](spark, data_dir), "id_cuota") == [1]


def test_as_of_join_requires_exactly_one_effective_position_version(run):
    versions = [
        make_validity_interval(JANUARY, MARCH),
        make_validity_interval(FEBRUARY, MARCH),
        {"removedate": JANUARY},
    ]
    result = run(
        "credit_position_as_of",
        cs_position=[
            {"positionseq": 1, "name": "A", **version} for version in versions
        ],
        cs_salestransaction=[
            {"compensationdate": datetime(2024, month, 1)} for month in (1, 2, 3)
        ],
        cs_credit=[{"salestransactionseq": seq} for seq in (1, 2, 3, None)],
    )
    assert values(result, "creditseq", "n_versions", "status", "positionname") == [
        (1, 1, "OK", "A"),
        (2, 2, "AMBIGUOUS", None),
        (3, 0, "NOT_FOUND", None),
        (4, 0, "NOT_FOUND", None),
    ]


def test_hierarchy_rollup_sums_descendants_without_double_counting_cycles(run):
    result = run(
        "hierarchy_rollup",
        cs_position=[
            {"name": "A", "managerseq": manager} for manager in (99, 1, 2, 5, 4, 4)
        ],
        cs_credit=[
            {"positionseq": seq, "genericnumber3": Decimal("0.995")}
            for seq in (2, 3, 3, 4, 6)
        ],
    )
    assert values(result) == [
        (1, 1, 0, False, 3, 0, 3),
        (2, 1, 1, False, 2, 1, 3),
        (3, 1, 2, False, 1, 2, 2),
        (4, None, None, True, 3, 1, 2),
        (5, None, None, True, 3, 0, 2),
        (6, None, None, False, 1, 1, 1),
    ]


def test_directory_lists_current_users_with_a_principal(run):
    user = {"name": "A", "islast": 1, "participantemail": "", "lastname": "Last"}
    users = [
        {**user, "payeeid": "1-0000", "firstname": "First"},
        {**user, "payeeid": "1-US01"},
        {**user, "payeeid": "1-US02", "participantemail": None},
        {**user, "payeeid": "1-US03", "islast": 0},
        {**user, "payeeid": "2-0000"},
        {**user, "payeeid": "1"},
    ]
    result = run(
        "participant_directory",
        cs_position=users,
        modificar_mediador=[{"payeeid": "1-0000"}] * 2,
    )
    assert values(result, "cod_usuario", "tipo_usuario", "usuario") == [
        ("1-0000", "PRINCIPAL", "First Last"),
        ("1-US01", "ADICIONAL", "Last"),
    ]


def test_selects_latest_pay_run_and_breaks_ties_by_highest_id(run):
    runs = [
        (2, "CompensateAndPay"),
        (2, "x CompensateAndPay"),
        (1, "CompensateAndPay"),
        (3, "compensateandpay"),
    ]
    records = [
        {
            "tipo": "RUN",
            "periodseq": 1,
            "fecha_hora": datetime(2024, 2, day),
            "texto": text,
        }
        for day, text in runs
    ]
    periods = [
        make_period(1, Month(2024, 1)),
        make_period(1, Month(2024, 1), calendarseq=2),
        make_period(2, Month(2024, 2)),
    ]
    result = run("pay_run_for_period", registro_procesos=records, catalogo=periods)
    assert values(result, "periodseq", "run_id", "n_runs") == [(1, 2, 3)]


def test_run_context_ambiguous_lookup_takes_precedence_over_not_found(run):
    units = [
        {"tipo": "PROCESSINGUNIT", "seq": seq, "name": name}
        for seq, name in [(7, "U"), (8, "V"), (8, "W")]
    ]
    runs = [
        {"periodseq": seq, "processingunitseq": unit}
        for seq, unit in [(1, 7), (None, 7), (2, 8)]
    ]
    result = run(
        "run_context",
        registro_procesos=[{"tipo": "RUN", "calendarseq": 5, **keys} for keys in runs],
        catalogo=[
            make_period(1, Month(2024, 1), calendarseq=5),
            {"tipo": "CALENDAR", "seq": 5, "name": "C"},
            *units,
        ],
    )
    assert values(result) == [
        (1, "Enero 2024", "C", "U", "OK"),
        (2, None, "C", "U", "NOT_FOUND"),
        (3, None, "C", None, "AMBIGUOUS"),
    ]


def test_login_audit_start_timestamp_is_exclusive(run):
    events = [
        (30, "Login", "a"),
        (31, "Login", "ADMIN_PORTAL"),
        (31, "Login", None),
        (31, "login", "a"),
    ]
    events += [(33, "Login", "a")] * 100 + [(32, "Logout", "a")]
    records = [
        {
            "tipo": "AUDIT",
            "fecha_hora": datetime(2023, 11, 15, 12, minute),
            "eventtype": event,
            "userid": user,
        }
        for minute, event, user in events
    ]
    result = run("login_audit", registro_procesos=records)
    assert values(result, "place", "id") == list(enumerate([105, *range(5, 104)], 1))


def test_load_inventory_counts_rows_per_file_in_every_target_table(run):
    first_load = datetime(2024, 1, 1)
    last_load = datetime(2024, 1, 2)
    result = run(
        "load_inventory",
        movimiento_recibos=[receipt(1), receipt(1, createdate=last_load)],
        cs_salestransaction=[{"batchname": "file"}, {"batchname": "FILE"}, {}],
        movimiento_polizas=[{}],
        cartera=[{"modif_source": "file"}, {}],
    )
    assert values(result) == [
        ("FILE", 0, 1, 0, 0, 0, None, None),
        ("file", 2, 1, 1, 0, 1, first_load, last_load),
    ]


def test_purge_line_is_idempotent_and_keeps_other_business_line(spark, tables, out):
    data_dir = tables(cartera=[{}, {}, {"ramo": "CAUCION"}], movimiento_polizas=[{}])
    for deleted_portfolio_rows, deleted_movements in [(2, 1), (0, 0)]:
        counts = values(
            QUERIES["purge_line"](spark, data_dir, out),
            "table_name",
            "n_deleted",
            "n_after",
        )
        assert counts == [
            ("cartera", deleted_portfolio_rows, 1),
            ("movimiento_polizas", deleted_movements, 0),
        ]


def test_normalize_keys_zero_pads_and_maps_only_credit_provinces_to_home_country(run):
    credit_movements = [
        {"idpais": country, "idmediador": "7", "idsubclave": "1"}
        for country in (52, 53)
    ]
    result = run(
        "normalize_keys",
        movimiento_polizas=[
            *credit_movements,
            {"ramo": "CAUCION", "idpais": 52, "idmediador": "8-2"},
        ],
    )
    assert values(result, "idpais", "positionname") == [
        (52, "0008-0002"),
        (53, "0007-0001"),
        (116, "0007-0001"),
    ]


def test_portfolio_diff_is_null_safe_and_reports_inactive_rows(run):
    active_row = {"num_poliza": 1, "cod_mediador": "0007", "activo": 1}
    result = run(
        "portfolio_diff",
        cartera=[
            active_row,
            active_row,
            {**active_row, "activo": 0},
            {**active_row, "activo": 0},
            {"ramo": "CAUCION"},
        ],
        movimiento_polizas=[
            {"num_poliza": policy, "idmediador": "7"} for policy in (1, 2)
        ],
    )
    assert values(result, "num_poliza", "activo") == [(1, 0)]


def test_settlement_sheet_uses_decimal_commas_and_empty_strings_for_nulls(run):
    header = {
        "tipo": "RECIBO",
        "iddoc": 1,
        "periodseq": 1,
        "importe": Decimal("-1234.5"),
    }
    lines = [{"tipo": "DETALLE_RECIBO", "iddoc": doc_id} for doc_id in (1, 2)]
    result = run(
        "settlement_sheet",
        liquidaciones=[header, *lines],
        catalogo=[make_period(1, Month(2024, 1))],
    )
    assert values(result, "iddoc", "importe_total", "importe_detalle") == [
        ("1", "-1234,50", "")
    ]


def test_load_switch_includes_start_date_and_excludes_end_date(run):
    load_times = [
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 1),
        datetime(2024, 1, 31, 23),
        datetime(2024, 2, 1),
    ]
    result = run(
        "load_switches",
        lineas_fichero=[
            {**make_feed_line("TXN"), "batchname": name, "createdate": ts}
            for name, ts in zip("abcd", load_times)
        ],
        catalogo=[
            {
                "tipo": "FLAG",
                "name": "CARGA_TXN",
                "genericboolean1": 1,
                **make_validity_interval(JANUARY, FEBRUARY),
            }
        ],
    )
    assert values(result) == [
        ("a", False, 1),
        ("b", True, 1),
        ("c", True, 1),
        ("d", False, 1),
    ]


def test_transaction_exists_requires_non_null_composite_key_match(run):
    key = {"orderid": "A", "sublinenumber": 1, "eventtypeid": "COBRO"}
    result = run(
        "transaction_exists",
        cs_salestransaction=[
            {**key, "linenumber": line_number} for line_number in (1, 1, None)
        ],
        lineas_fichero=[
            make_feed_line("TXN", **key, linenumber=line_number)
            for line_number in (1, 2, "")
        ],
    )
    assert values(result, "id", "is_stored") == [(1, True), (2, False), (3, False)]


def test_default_search_requires_pattern_match_and_listed_business_unit(run):
    agents = [
        ("1-0000", "Spain"),
        ("2-0001", "Portugal"),
        ("3-1000", "Spain"),
        ("4-0000", "spain"),
        (None, "Spain"),
    ]
    rows = [{"positionname": name, "businessunit": unit} for name, unit in agents]
    assert values(run("pattern_search", modificar_mediador=rows), "positionname") == [
        "1-0000",
        "2-0001",
    ]
