"""Column expressions: text cleaning, locale numbers, till times and business days."""

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.functions.numbers import locale_decimal, locale_whole, plain_double, sale_units
from comanda.functions.text import clean_text, title_case
from comanda.functions.times import add_business_days, parse_open_time


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("coca-cola", "Coca-Cola"),
        ("soda 33cl", "Soda 33Cl"),
        ("JUGO PIÑA", "Jugo Piña"),
        ("Pan.Sour.Doug.Trigo", "Pan.Sour.Doug.Trigo"),
        ("agua  de  mora", "Agua  De  Mora"),
        ("café x2", "Café X2"),
        ("", ""),
        # a decomposed accent is a combining mark: it ends the letter run
        ("maíz", "MaíZ"),
    ],
)
def test_title_case(spark, raw, expected):
    assert _one(spark, [(raw,)], "s string", title_case(F.col("s"))) == [expected]


def test_plain_names_are_cased_whole(spark):
    names = [("CRÊPE-DULCE 12oz it's",), ("ŁÓDŹ-bar 2x",), ("a\x01 b",), (" -x ",), (None,)]
    assert _one(spark, names, "s string", title_case(F.col("s"))) == ["Crêpe-Dulce 12Oz It'S", "Łódź-Bar 2X", "A\x01 B", " -X ", None]
    plan = spark.createDataFrame(names[:1], "s string").select(title_case(F.col("s")))._jdf.queryExecution().optimizedPlan()
    assert "initcap" in plan.toString()


def test_clean_text_strips_unicode_space_and_keeps_inner(spark):
    rows = [("\t Té  verde \t",), (None,), ("   ",)]
    assert _one(spark, rows, "s string", clean_text(F.col("s"))) == ["Té  verde", "", ""]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1.234,56", Decimal("1234.56")),
        ("1,234.56", Decimal("1234.56")),
        ("8,5", Decimal("8.50")),
        ("8.000", Decimal("8.00")),
        ("1,234", Decimal("1.23")),
        ("1.234.567", Decimal("0.00")),
        ("$8000", Decimal("0.00")),
        ("n/a", Decimal("0.00")),
        ("", Decimal("0.00")),
        (None, Decimal("0.00")),
        ("12.500,00", Decimal("12500.00")),
        ("-1.005", Decimal("-1.01")),
        (" 0,50 ", Decimal("0.50")),
    ],
)
def test_locale_decimal(spark, raw, expected):
    assert _one(spark, [(raw,)], "s string", locale_decimal(F.col("s"), 12, 2)) == [expected]


@pytest.mark.parametrize("raw,expected", [("2.0", 2), ("2", 2), ("", 0), ("3,9", 3), ("-1.5", -1), ("x", 0)])
def test_locale_whole(spark, raw, expected):
    assert _one(spark, [(raw,)], "s string", locale_whole(F.col("s"))) == [expected]


def test_plain_double_defaults(spark):
    rows = [("1,00",), ("2",), (" 3.5 ",), (None,), ("12.500,00",)]
    assert _one(spark, rows, "s string", plain_double(F.col("s"), 1.0)) == [1.0, 2.0, 3.5, 1.0, 1.0]


def test_sale_units(spark):
    rows = [(None,), (Decimal("0"),), (Decimal("0.5"),), (Decimal("2.9"),), (Decimal("-1.5"),)]
    assert _one(spark, rows, "q decimal(10,2)", sale_units(F.col("q"))) == [1, 1, 0, 2, -1]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2026-05-01 12:00:00", datetime.datetime(2026, 5, 1, 12, 0, 0)),
        ("1/5/2026 9:05", datetime.datetime(2026, 5, 1, 9, 5)),
        ("01/05/2026  09:05:07", datetime.datetime(2026, 5, 1, 9, 5, 7)),
        ("2026-5-1 7:2", datetime.datetime(2026, 5, 1, 7, 2)),
        ("2026-05-01", None),
        ("2026-05-01T12:00:00", None),
        ("2026-05-01 12:00:00.5", None),
        ("31/02/2026 10:00", None),
        ("2026-05-01 24:00", None),
        ("2026-05-01 10:00:60", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_open_time(spark, raw, expected):
    assert _one(spark, [(raw,)], "s string", parse_open_time(F.col("s"))) == [expected]


def test_business_days_examples(spark):
    rows = [
        (datetime.date(2026, 5, 1), 1),  # Friday
        (datetime.date(2026, 5, 2), 1),  # Saturday
        (datetime.date(2026, 4, 30), 2),  # Thursday
        (datetime.date(2026, 5, 2), 0),  # Saturday, no offset
        (datetime.date(2026, 5, 2), -3),
    ]
    got = _one(spark, rows, "d date, n int", add_business_days(F.col("d"), F.col("n")))
    assert got == [
        datetime.date(2026, 5, 4),
        datetime.date(2026, 5, 4),
        datetime.date(2026, 5, 4),
        datetime.date(2026, 5, 2),
        datetime.date(2026, 5, 2),
    ]


def test_business_days_match_numpy_calendar(spark):
    start = datetime.date(2026, 1, 1)
    rows = [(start + datetime.timedelta(days=d), n) for d in range(28) for n in range(1, 31)]
    got = _one(spark, rows, "d date, n int", add_business_days(F.col("d"), F.col("n")))
    want = [
        np.busday_offset(np.datetime64(d), n, roll="backward").astype(datetime.date)
        if np.is_busday(np.datetime64(d))
        else np.busday_offset(np.datetime64(d), n - 1, roll="forward").astype(datetime.date)
        for d, n in rows
    ]
    assert got == want
