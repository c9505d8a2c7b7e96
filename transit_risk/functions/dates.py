"""Date column expressions shared by the models and reports.

Every function returns a ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation and can be used in ``select``, ``where`` and ``groupBy`` alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms a month label may take in the monthly feeds: US month-first and ISO.
MONTH_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The reporting window of the monthly models: 2023-01-01 <= day < 2025-01-01.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_text(c: str | Column) -> Column:
    """Read month text leniently: exactly ``MM/dd/yyyy`` or ``yyyy-MM-dd`` gives that date.

    Anything else (blank, padded with spaces, an impossible month such as ``2024-13``) gives
    NULL instead of an error. The shape is checked first so that a valid but differently
    shaped value (``1/5/2024``) is not silently accepted by a lenient parser.
    """
    c = _col(c)
    return (
        F.when(c.rlike(MONTH_FIRST_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_day_first_text(c: str | Column) -> Column:
    """Read month text as a day-first loader would: ``dd/MM/yyyy`` or ISO ``yyyy-MM-dd``.

    This is how a day-first CSV reader turns ``11/01/2024`` into 2024-01-11.
    """
    c = _col(c)
    return (
        F.when(c.rlike(MONTH_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def swap_day_month(c: str | Column) -> Column:
    """Rebuild a date with day and month exchanged; the year stays and NULL stays NULL.

    A day above 12 has no month to become, so the expression fails the job under ANSI mode
    rather than inventing a date.
    """
    c = _col(c)
    return F.make_date(F.year(c), F.dayofmonth(c), F.month(c))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a ``DateType`` (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def in_window(c: str | Column, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> Column:
    """Half-open date range ``start <= c < end`` on the untransformed column, so it reaches the scan."""
    c = _col(c)
    return (c >= F.lit(start)) & (c < F.lit(end))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole months from one month start to another (``2023-01`` to ``2023-03`` is 2)."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
