"""Day-first date parsing as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?"
# d/m/yyyy or d-m-yyyy, then an optional time.
DAY_FIRST = r"^\s*(\d{1,2})[/-](\d{1,2})[/-](\d{4})" + _TIME + r"\s*$"
# ISO yyyy-mm-dd, then an optional time.
ISO_DATE = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + r"\s*$"


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def _build(col: Column, pattern: str, year: int, month: int, day: int) -> Column:
    def num(i, default=None):
        text = _part(col, pattern, i)
        value = F.when(text != "", text.cast("int"))
        return value if default is None else F.coalesce(value, F.lit(default))

    return F.when(
        col.rlike(pattern),
        F.try_make_timestamp_ntz(num(year), num(month), num(day), num(4, 0), num(5, 0),
                                 num(6, 0).cast("decimal(8,6)")),
    )


def parse_day_first(col: Column) -> Column:
    """Start-of-activity text as a timestamp without time zone.

    Accepts d/m/yyyy and d-m-yyyy (day first) or ISO yyyy-mm-dd, each with an
    optional H:MM or H:MM:SS time. Impossible dates such as 31/02 and any
    other text give null.
    """
    return F.coalesce(_build(col, DAY_FIRST, 3, 2, 1), _build(col, ISO_DATE, 1, 2, 3))
