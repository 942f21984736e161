from datetime import datetime

import pytest

from corretaje.cli import build_parser, main
from corretaje.functions.dates import Month
from tests.building import values


def test_options_are_derived_from_query_parameters():
    argv = "rollback_settlement data --out-dir out --month 2024-02 --cutoff 2024-03-08T17:00".split()
    options = build_parser().parse_args(argv)
    assert (options.month, options.cutoff) == (Month(2024, 2), datetime(2024, 3, 8, 17))
    assert "run_time" not in options


def test_job_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["fix_zero_shares", "data"])
    assert "--out-dir" in capsys.readouterr().err


def test_save_option_writes_report_as_parquet(spark, tiny, out):
    main(["settlement_headers", tiny, "--months", "2024-01", "2024-02", "--save", out])
    assert set(values(spark.read.parquet(out), "periodo")) == {
        "Enero 2024",
        "Febrero 2024",
    }
