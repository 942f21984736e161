"""Tests that reverting or purging a batch removes its rows and special rates from the portfolio."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from corretaje.operators import ordering, partitions
from corretaje.plans.operations.queries import (
    lay_out_tables,
    preview_purge,
    purge_batch,
)
from corretaje.plans.portfolio.queries import (
    correct_policy,
    reload_credit_portfolio,
    revert_portfolio_load,
)
from corretaje.plans.rates.history import APPLIED_RATES_TABLE, FORMER_RATES_TABLE
from corretaje.plans.rates.queries import apply_special_rates
from corretaje.sources.back_office import BackOffice
from tests.building import to_multiset, make_feed_line, count_rows_written, values

AGENT = {"cod_mediador": "0001", "cod_subclave": "0000"}


def cover(policy: int, **more) -> dict:
    return {
        "num_poliza": policy,
        "idmodalidad": 215,
        "num_anualidad": 1,
        "num_fianza": 0,
        **AGENT,
        **more,
    }


def rate(batch_name: str, policy: int, p_emision: str, **fields) -> dict:
    feed_line = make_feed_line(
        "COMESP",
        modalidad=215,
        num_poliza=policy,
        **AGENT,
        p_emision=p_emision,
        **fields,
    )
    return {**feed_line, "batchname": batch_name}


def make_movement(batch_name: str, policy: int, day: int, share: str) -> dict:
    feed_fields = {
        "batchname": batch_name,
        "createdate": datetime(2024, 1, day),
        "porc_intermediacion": Decimal(share),
    }
    return {
        "num_poliza": policy,
        "idmodalidad": 215,
        "num_anualidad": 1,
        "idmediador": "1",
        "idsubclave": "0",
        **feed_fields,
    }


def test_reverting_rate_batch_matches_never_applying_it(
    spark, tables, out, published, monkeypatch
):
    rng = Random(4)
    policies = range(30)
    end_dates = [None, date(2024, 6, 30), date(2025, 6, 30)]

    def make_random_coverage(policy: int) -> dict:
        rates = {
            name: rng.choice([None, Decimal(1)])
            for name in ("p_especial_emision", "p_intermediacion")
        }
        return cover(
            policy,
            fecha_fin=rng.choice(end_dates),
            modif_user=rng.choice([None, "CARGA"]),
            **rates,
        )

    def make_rate_lines(batch_name: str) -> list[dict]:
        policy_rates = [
            (policy, rng.choice(["", "0.1", "0.2"]))
            for policy in rng.sample(policies, 18)
        ]
        return [
            rate(
                batch_name, *policy_rate, fec_fin=rng.choice(["", "never", "20261231"])
            )
            for policy_rate in policy_rates
        ]

    coverages = [make_random_coverage(policy) for policy in policies for _ in range(4)]
    baseline_dir = f"{out}-without"
    for day, batch_name in enumerate(["early", "bad", "late"], 1):
        data_dir = tables(cartera=coverages, lineas_fichero=make_rate_lines(batch_name))
        for out_dir in [out] if batch_name == "bad" else [out, baseline_dir]:
            apply_special_rates(
                spark, data_dir, out_dir, run_time=datetime(2024, 1, day)
            )

    revert_portfolio_load(spark, data_dir, out, patterns=["b_d"])
    for table in ("cartera", APPLIED_RATES_TABLE, FORMER_RATES_TABLE):
        assert to_multiset(published(table)) == to_multiset(
            BackOffice(spark, data_dir, baseline_dir).warehouse.read(table)
        )

    lay_out_tables(spark, data_dir, out)
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 2)
    revert_portfolio_load(spark, data_dir, out, patterns=["early", "late"])
    assert to_multiset(published("cartera")) == to_multiset(
        BackOffice(spark, data_dir).portfolio
    )
    assert (
        published(APPLIED_RATES_TABLE).isEmpty()
        and published(FORMER_RATES_TABLE).isEmpty()
    )


def test_small_revert_preserves_manual_fixes_and_other_partitions_across_restart(
    spark, tables, out, published, stop_once, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 20)
    data_dir = tables(
        cartera=[*map(cover, range(300))],
        lineas_fichero=[rate("bad", 7, "0.9"), rate("good", 8, "0.1")],
    )
    apply_special_rates(spark, data_dir, out)
    correct_policy(spark, data_dir, out, policy=7, share=Decimal(50))
    rows_written_before = count_rows_written(out, "cartera")

    stop_once(
        lambda manifest: "portfolio_reverted_rows" in manifest["tables"], published=True
    )
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        revert_portfolio_load(spark, data_dir, out, patterns=["bad"])
    changes_df = revert_portfolio_load(spark, data_dir, out, patterns=["bad"])
    columns = [
        "accion",
        "num_poliza",
        "p_especial_emision",
        "p_intermediacion",
        "modif_user",
    ]
    assert values(changes_df, *columns) == [("RERATE", 7, None, 50, "MANUAL")]
    assert values(
        published("cartera").dropna(subset="p_especial_emision"), "num_poliza"
    ) == [8]
    assert (
        published("cartera").count() == 300
        and count_rows_written(out, "cartera") - rows_written_before < 40
    )


def test_purge_reverts_both_policy_rows_and_rates(spark, tables, out, published):
    good_movements = [
        make_movement("good", policy, 1, "0.1") for policy in (1, 3, 4)
    ] + [make_movement("twin", 3, 2, "0.3")]
    bad_movements = [make_movement("bad", policy, 2, "0.9") for policy in (1, 2, 3)]
    data_dir = tables(
        movimiento_polizas=good_movements + bad_movements,
        lineas_fichero=[rate("bad", policy, "0.5") for policy in (2, 4)],
    )
    reload_credit_portfolio(spark, data_dir, out)
    apply_special_rates(spark, data_dir, out)

    preview_df = preview_purge(spark, data_dir, out, patterns=["bad"]).where(
        f"table_name IN ('cartera', '{APPLIED_RATES_TABLE}')"
    )
    assert values(preview_df) == [
        ("cartera", "bad", 3, 0),
        ("cartera", "good", 0, 2),
        (APPLIED_RATES_TABLE, "bad", 2, 0),
    ]

    purge_batch(spark, data_dir, out, patterns=["bad"])
    clean_data_dir = tables(movimiento_polizas=good_movements)
    reload_credit_portfolio(spark, clean_data_dir, f"{out}-without")
    assert to_multiset(published("cartera")) == to_multiset(
        BackOffice(spark, clean_data_dir, f"{out}-without").portfolio
    )
    assert values(published("cartera"), "num_poliza", "p_intermediacion") == [
        (1, 10),
        (3, 30),
        (4, 10),
    ]
    assert (
        published(APPLIED_RATES_TABLE).isEmpty()
        and published(FORMER_RATES_TABLE).isEmpty()
    )
