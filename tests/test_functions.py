"""Tests for column expressions. All tax IDs and bank accounts below are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from corretaje.functions import amounts, fields, identifiers, keys, text
from corretaje.functions.dates import Month


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, expected: dict) -> None:
        input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect())
            == expected
        )

    return assert_expression_results


def test_personal_id_validation(check):
    expected = {
        **dict.fromkeys(
            ["12345678Z", "X1234567L", "K1234567L", "Y1234567X", "Z1234567R"], "OK"
        ),
        **dict.fromkeys(
            ["12345678z", "", "12345678Z\n", " 12345678Z", "12345678I", "1234567٨Z"],
            "FORMAT",
        ),
        "12345678A": "CHECK",
        None: "NULL",
    }
    check(identifiers.personal_id_verdict, expected)


def test_company_id_validation(check):
    expected = {
        **dict.fromkeys(
            ["A12345674", "C12345674", "C1234567D", "P1234567D", "A0012345E"], "OK"
        ),
        **dict.fromkeys(["A12345675", "A1234567D", "C1234567E"], "CHECK"),
        **dict.fromkeys(["A1234567K", "A123456", "P1234567", "a12345674"], "FORMAT"),
    }
    check(
        identifiers.company_id_verdict,
        {**expected, "P1234567A": "OK", "P12345674": "OK"},
    )
    validate_strict = partial(identifiers.company_id_verdict, strict=True)
    check(validate_strict, {**expected, "P1234567A": "CHECK", "P12345674": "CHECK"})


def test_iban_validation(check):
    expected = {
        "ES5500000000000000000001": "OK",
        "ES55 0000-0000 0000 0000 0001": "OK",
        "ES0600000000000000000010": "OK",
        "ES5600000000000000000001": "CHECK",
        "ES550000000000000000001": "FORMAT",
        "es5500000000000000000001": "FORMAT",
        "ES55\t00000000000000000001": "FORMAT",
        None: "NULL",
    }
    check(
        lambda iban: identifiers.validate_iban(identifiers.normalize_iban(iban)),
        expected,
    )


def test_typed_fields_are_parsed_strictly(check):
    invalid_integers = dict.fromkeys(["9" * 19, "-1", " 1", "1\n", "٣", ""])
    check(fields.read_integer, {"007": 7, "9" * 18: 10**18 - 1, **invalid_integers})
    check(
        fields.read_money,
        {
            "-1.5": Decimal("-1.5"),
            **dict.fromkeys(["1,5", "1.", ".5", "1.234", "+1", "1e3"]),
        },
    )
    check(
        fields.read_rate,
        {
            "0.0425": Decimal("0.0425"),
            "1": 1,
            **dict.fromkeys(["10", "0.04255", "-0.1"]),
        },
    )
    check(
        fields.read_date,
        {
            "20240229": date(2024, 2, 29),
            **dict.fromkeys(["20230229", "18991231", "2024-2-9"]),
        },
    )


def test_round_to_cents_rounds_half_away_from_zero(check):
    expected = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "2.675": Decimal("2.68"),
        "-0.004": 0,
    }
    check(
        lambda amount: amounts.round_to_cents(amount.cast(amounts.WIDE_DECIMAL_TYPE)),
        expected,
    )


def test_like_supports_two_wildcards_and_no_escape_character(check):
    expected = {"[a]\\x.": True, "[a]\\\n\n.": True, "[a]_.": False, "a\\x.": False}
    check(lambda value: text.like(value, "[a]\\_%."), expected)
    check(lambda value: text.like(value, "%"), {"": True, "x": True, None: None})


def test_substring_before_and_after_separator(check):
    check(
        lambda value: text.before(value, "-"),
        {"a-b-c": "a", "-b": "", "ab": "", None: None},
    )
    check(
        lambda value: text.after(value, "-"),
        {"a-b-c": "b-c", "a-": "", "ab": "", None: None},
    )


def test_business_key_expressions(check):
    check(
        keys.policy_number,
        {"09100700001000": 700001, "0910070000": None, "091007000O1": None, None: None},
    )
    check(
        keys.is_bond, {"091": True, "098x": True, "215": False, "": False, None: True}
    )
    check(keys.agent_code, {"7": "0007", "123456": "1234", "": "0000", " 7": "00 7"})
    check(keys.principal_of, {"0012-0003": "0012-0000", "0012": None})


def test_month_parsing_and_arithmetic():
    assert Month.parse("2024-09").period_name == "Septiembre 2024"
    assert Month(2023, 12).following == Month(2024, 1)
    assert Month(2024, 10) - Month(2023, 1) == 21
