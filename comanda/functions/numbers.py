"""Mixed-locale number parsing for till exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.functions.text import clean_text, strip_text

# A plain decimal: optional sign, digits, at most one '.'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def locale_number_text(raw: Column) -> Column:
    """Rewrite a till amount into plain decimal text, or NULL if unreadable.

    With both ',' and '.', the one that appears first is the thousands mark and
    every copy of it goes; a remaining ',' is the decimal point. A lone ',' is a
    decimal point. So '1.234,56' and '1,234.56' read 1234.56, '8,5' reads 8.5,
    '8.000' reads 8 and '1,234' reads 1.234; '1.234.567' and '$8000' are
    unreadable. Blank text is '0'.
    """
    s = clean_text(raw)
    comma = F.instr(s, ",")
    dot = F.instr(s, ".")
    norm = (
        F.when((comma > 0) & (dot > 0) & (comma < dot), F.replace(s, F.lit(","), F.lit("")))
        .when((comma > 0) & (dot > 0), F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(comma > 0, F.replace(s, F.lit(","), F.lit(".")))
        .otherwise(s)
    )
    return F.when(s == "", F.lit("0")).when(norm.rlike(PLAIN_DECIMAL), norm)


def locale_decimal(raw: Column, precision: int, scale: int) -> Column:
    """A till amount as an exact decimal, rounded half away from zero; unreadable is 0."""
    target = f"decimal({precision},{scale})"
    return F.coalesce(locale_number_text(raw).try_cast(target), F.lit(0).cast(target))


def locale_whole(raw: Column) -> Column:
    """A till count (diners) truncated toward zero to an int; unreadable is 0."""
    text = locale_number_text(raw)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    return F.coalesce(
        F.when(whole.rlike("[0-9]"), whole).try_cast("int"),
        F.lit(0),
    )


def plain_double(raw: Column, default: float) -> Column:
    """Parse trimmed text only if it is a plain decimal; otherwise ``default``."""
    s = strip_text(raw)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double")).otherwise(F.lit(default)).cast("double")


def sale_units(quantity: Column) -> Column:
    """Units of a sales line for traffic and mix: quantity truncated toward zero, 0 or NULL counts as 1."""
    q = F.coalesce(quantity, F.lit(0))
    return F.when(q == 0, F.lit(1)).otherwise(q.cast("long")).cast("long")
