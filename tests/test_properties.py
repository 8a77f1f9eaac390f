"""Property checks: column functions against plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comanda.functions.numbers import locale_decimal, locale_whole
from comanda.functions.text import clean_text, title_case

_EDGE = regex.compile(r"^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$")


def number_text(raw):
    s = _EDGE.sub("", raw or "")
    if s == "":
        return "0"
    if "," in s and "." in s:
        first = "," if s.index(",") < s.index(".") else "."
        s = s.replace(first, "")
        s = s.replace(",", ".")
    elif "," in s:
        s = s.replace(",", ".")
    return s if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


def expected_decimal(raw):
    t = number_text(raw)
    if t is None:
        return Decimal("0.00")
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")
    return v if abs(v) < Decimal("1e10") else Decimal("0.00")


def expected_whole(raw):
    t = number_text(raw)
    if t is None:
        return 0
    whole = re.match(r"[+-]?[0-9]*", t).group(0)
    if not re.search(r"[0-9]", whole):
        return 0
    v = int(whole)
    return v if -(2**31) <= v < 2**31 else 0


def expected_title(s):
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


numbers = st.text(alphabet="0123456789.,-+ $\t", min_size=0, max_size=14)
names = st.text(alphabet=st.sampled_from(list("abcXYZ ñÑéÉ-.09'́") + [" ", "\t"]), max_size=16)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=40))
def test_locale_numbers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(locale_decimal(F.col("s"), 12, 2).alias("d"), locale_whole(F.col("s")).alias("w")).collect()
    assert [r.d for r in got] == [expected_decimal(v) for v in values]
    assert [r.w for r in got] == [expected_whole(v) for v in values]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=40))
def test_title_case_and_trim_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(clean_text(F.col("s")))).collect()]
    assert got == [expected_title(_EDGE.sub("", v)) for v in values]


def expected_time(raw):
    import datetime

    if raw is None:
        return None
    s = re.sub(" +", " ", raw)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?", s)
    if m:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?", s)
        if not m:
            return None
        d, mo, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return datetime.datetime(y, mo, d, int(m.group(4)), int(m.group(5)), int(m.group(6) or 0))
    except ValueError:
        return None


@st.composite
def open_times(draw):
    y = draw(st.sampled_from(["2025", "2026", "0999"]))
    mo = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    h, mi, se = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
    pad = draw(st.booleans())

    def f(v):
        return f"{v:02d}" if pad else str(v)

    date = draw(st.sampled_from([f"{y}-{f(mo)}-{f(d)}", f"{f(d)}/{f(mo)}/{y}"]))
    clock = draw(st.sampled_from([f"{f(h)}:{f(mi)}:{f(se)}", f"{f(h)}:{f(mi)}", f"{f(h)}:{f(mi)}:{f(se)}.5"]))
    sep = draw(st.sampled_from([" ", "  ", "T", ""]))
    return date if sep == "" else date + sep + clock


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(open_times(), min_size=1, max_size=60))
def test_open_time_parsing_follows_the_layouts(spark, values):
    from comanda.functions.times import parse_open_time

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_open_time(F.col("s"))).collect()]
    assert got == [expected_time(v) for v in values]
