"""Unit vectors for the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstar.functions import dates, labels, money, text


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [(" ana\t", "ana"), (" x \n", "x"), ("  ", ""), ("a b", "a b"), ("\x1cab\x1f", "ab"), (None, None)],
)
def test_strip_removes_unicode_white_space(spark, raw, expected):
    assert one(spark, text.strip, raw) == expected


@pytest.mark.parametrize(
    "raw, expected", [("mary ANN", "Mary ann"), ("éLODIE", "Élodie"), ("x", "X"), ("", "")]
)
def test_capitalize_upper_first_lower_rest(spark, raw, expected):
    assert one(spark, text.capitalize, raw) == expected


@pytest.mark.parametrize(
    "raw, ok",
    [("Ana", True), ("mary ANN", True), ("A×÷", True), ("J0hn", False), ("O'Neil", False),
     ("Ana-Lu", False), ("Łukasz", False), ("Ana Lu", True)],
)
def test_name_pattern(spark, raw, ok):
    assert one(spark, lambda c: c.rlike(text.NAME_PATTERN), raw) is ok


@pytest.mark.parametrize(
    "raw, ok",
    [("a.b+c@example.com", True), ("a@b", False), ("a@b.c", False), ("a b@example.com", False),
     ("é@example.com", False)],
)
def test_email_pattern(spark, raw, ok):
    assert one(spark, lambda c: c.rlike(text.EMAIL_PATTERN), raw) is ok


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1709596800", dt.date(2024, 3, 5)),
        ("1709596800000", None),
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-03-05T23:30:00Z", dt.date(2024, 3, 5)),
        ("2024-03-05T23:30:00-03:00", dt.date(2024, 3, 5)),
        ("2024-03-05 10:00:00", dt.date(2024, 3, 5)),
        ("  2024-03-05 ", dt.date(2024, 3, 5)),
        ("05-03-2024", dt.date(2024, 5, 3)),
        ("25-03-2024", dt.date(2024, 3, 25)),
        ("05/03/2024", dt.date(2024, 3, 5)),
        ("2024/03/05", dt.date(2024, 3, 5)),
        ("20240305", dt.date(2024, 3, 5)),
        ("March 5, 2024", dt.date(2024, 3, 5)),
        ("Mar 5, 2024", dt.date(2024, 3, 5)),
        ("5 Mar 2024", dt.date(2024, 3, 5)),
        ("31/02/2024", None),
        ("202403", None),
        ("2024-03-05 junk", None),
        ("2024-03-05T99:99", None),
        ("2024-03-05 24:00", None),
        ("2024-03-05 10:60:00", None),
        ("soon", None),
        (None, None),
    ],
)
def test_transaction_date_forms(spark, raw, expected):
    assert one(spark, dates.parse_transaction_date, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1996-5-30", dt.date(1996, 5, 30)), (" 1996-05-30 ", dt.date(1996, 5, 30)), ("1996-02-30", None),
     ("30/05/1996", None), ("1996-05-30 10:00", None)],
)
def test_birth_date(spark, raw, expected):
    assert one(spark, dates.parse_birth_date, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("Tuesday, March 5th, 2024", dt.date(2024, 3, 5)), ("5 march 2024", dt.date(2024, 3, 5)),
     ("05.03.2024", dt.date(2024, 3, 5)), ("2024-03-05", dt.date(2024, 3, 5)), ("nonsense", None),
     ("05-Mar-2024", dt.date(2024, 3, 5)), ("March 5, 2024 10:30", dt.date(2024, 3, 5)),
     ("Tue Mar 5 10:00:00 2024", dt.date(2024, 3, 5)), ("5 Sept 2024", dt.date(2024, 9, 5)),
     ("5/3/24", dt.date(2024, 3, 5)), ("5/3/2024", dt.date(2024, 3, 5)), ("3/25/24", dt.date(2024, 3, 25)),
     ("5 Mar 2024 at 10:30 pm", dt.date(2024, 3, 5)), ("2024-03-05 (Tuesday)", dt.date(2024, 3, 5)),
     ("2024-03-05T99:99", None)],
)
def test_free_form_dates(spark, raw, expected):
    assert one(spark, dates.parse_free_form_date, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [(1.005, Decimal("1.01")), (-1.005, Decimal("-1.01")), (2.675, Decimal("2.68")), (0.125, Decimal("0.13")),
     (99999999.994, Decimal("99999999.99")), (99999999.995, None), (float("nan"), None), (None, None)],
)
def test_money_rounds_half_away_from_zero(spark, raw, expected):
    assert one(spark, money.to_money, raw, "double") == expected


def test_money_out_of_range_flags_only_values(spark):
    assert one(spark, money.money_out_of_range, 1e8, "double") is True
    assert one(spark, money.money_out_of_range, None, "double") is False


def test_month_names(spark):
    got = [one(spark, labels.month_name, m, "int") for m in (1, 3, 12, 13, None)]
    assert got == ["Janeiro", "Março", "Dezembro", None, None]
