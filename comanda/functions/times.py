"""Till time parsing and the Monday-to-Friday calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted till opening-time layouts (day before month, one- or two-digit
# fields): yyyy-M-d H:m:s, d/M/yyyy H:m:s, yyyy-M-d H:m, d/M/yyyy H:m.
# Date-only values, a 'T' separator and fractional seconds fail.
OPEN_TIME_LAYOUTS = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$"
)
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def parse_open_time(date_open: Column) -> Column:
    """Wall-clock opening time (``timestamp_ntz``) of a till line, NULL if unreadable.

    Runs of spaces collapse to one; the text must match one of the accepted
    layouts exactly; day-first dates are rewritten to year-month-day and the
    result is cast to ``timestamp_ntz``, which rejects impossible dates (31/02)
    and out-of-range hours, minutes and seconds. No time zone is involved.
    """
    s = F.regexp_replace(date_open, " +", " ")
    iso = F.regexp_replace(s, _DAY_FIRST, "$3-$2-$1")
    return F.when(s.rlike(OPEN_TIME_LAYOUTS), iso.try_cast("timestamp_ntz"))


def weekday_monday0(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def add_business_days(day: Column, n: Column) -> Column:
    """The n-th Monday-to-Friday day after ``day`` (no holidays).

    ``n <= 0`` leaves the date unchanged, even on a weekend. With w the
    weekday (Monday 0) and c = min(w, 4), the offset is
    c - w + n + 2 * floor((c + n) / 5): Friday + 1 and Saturday + 1 give
    Monday, Thursday + 2 gives Monday.
    """
    w = F.weekday(day)
    c = F.least(w, F.lit(4))
    offset = c - w + n + F.lit(2) * F.floor((c + n) / 5).cast("int")
    return F.when(n <= 0, day).otherwise(F.date_add(day, offset.cast("int")))
