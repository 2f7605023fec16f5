"""Date parsing and tenor arithmetic.

Dates arrive as text in two layouts (``yyyy-MM-dd`` and ``M/d/yyyy``) with
blanks and junk mixed in. Parsing never fails a job: anything unreadable is
null. Tenors use a month-end rule rather than ``months_between``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import strip_ws

# Date layouts accepted in user files, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# A plain decimal number, read as a tenor in years.
_PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def parse_date(c: str | Column) -> Column:
    """Trimmed text as a date in one of ``DATE_FORMATS``; null if it is none."""
    t = strip_ws(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(t, f) for f in DATE_FORMATS])


def tenor_months(d: str | Column, as_of: dt.date | str) -> Column:
    """Whole months from the as-of month to the date's month, plus one when the
    date is the last day of its month (so 2026-06-30 from 2025-06-30 is 13)."""
    d = _col(d)
    a = as_date_literal(as_of)
    month_end = F.when(F.last_day(d) == d, F.lit(1)).otherwise(F.lit(0))
    return ((F.year(d) - F.year(a)) * 12 + (F.month(d) - F.month(a)) + month_end).cast("int")


def plain_years(c: str | Column) -> Column:
    """A plain decimal number in the text, as a double; null otherwise."""
    t = strip_ws(_col(c).cast("string"))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def tenor_columns(c: str | Column, as_of: dt.date | str, date: str | Column | None = None) -> tuple[Column, Column]:
    """``(months, Years)`` for a date-or-years text column.

    A date gives its month count and ``months / 12``; a plain number is already
    years and has no month count; anything else is null in both. ``date`` is a column
    with the text's ``parse_date``, which is otherwise worked out at each of its uses."""
    d = parse_date(c) if date is None else _col(date)
    months = tenor_months(d, as_of)
    years = F.when(d.isNotNull(), months / F.lit(12.0)).otherwise(plain_years(c))
    return months, years
