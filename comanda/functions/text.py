"""Text cleaning expressions for till exports and catalog files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a text value: ASCII controls that count
# as space, the Unicode separators (\p{Z}, which covers no-break and wide
# spaces) and next-line. Spark's own trim only removes the ASCII space.
WHITESPACE_CLASS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"
_EDGE_SPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Text of ASCII characters and western letters with one upper-case form each, which most product names are.
_PLAIN_TEXT = r"^[ -~À-ÖØ-Þà-öø-þ]*$"
_WORD_AFTER_MARK = r"(?<=[^\p{L} ])(?=\p{L})"
_BREAK = "\x01 "  # not in plain text


def strip_text(c: Column) -> Column:
    """Remove white space at both ends; NULL stays NULL.

    Most values carry no padding. Their first and last characters show that, so only the others are searched.
    """
    ends = F.concat(F.substring(c, 1, 1), F.substring(c, -1, 1))
    return F.when(ends.rlike(WHITESPACE_CLASS), F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def clean_text(c: Column) -> Column:
    """NULL becomes '', then white space is removed at both ends; inner spaces stay."""
    return strip_text(F.coalesce(c, F.lit("")))


def has_text(c: Column) -> Column:
    """True when the value holds anything besides white space (NULL and blank are false)."""
    return F.coalesce(c.rlike(f"[^{WHITESPACE_CLASS[1:-1]}]"), F.lit(False))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A run is a maximal sequence of Unicode letters; digits, punctuation, spaces
    and combining marks end it: 'coca-cola' -> 'Coca-Cola', 'coke 350ml' ->
    'Coke 350Ml'. Spark's ``initcap`` only starts words after spaces, which
    would change the mapping key of such names. In plain text a space is put
    before the other words for it, and removed again: far faster than casing
    run by run.
    """
    plain = F.replace(F.initcap(F.regexp_replace(c, _WORD_AFTER_MARK, _BREAK)), F.lit(_BREAK), F.lit(""))
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.rlike(_PLAIN_TEXT), plain).otherwise(F.array_join(cased, ""))


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL, any other value is kept."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_separator(name: Column) -> Column:
    """Till separator rows carry '===...' as product name."""
    return name.contains("===")
