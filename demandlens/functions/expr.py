"""Column expressions shared by every job.

All helpers return ``pyspark.sql.Column`` objects so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]

INF = float("inf")


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(n: ColumnLike, d: ColumnLike) -> Column:
    """``n / d`` that survives a zero divisor.

    For ``d = 0`` the result is +infinity when ``n > 0``, -infinity when
    ``n < 0`` and NULL when ``n = 0``.  NULL inputs give NULL, and a NaN
    quotient (infinity over infinity) becomes NULL so that it never sorts
    above real numbers.
    """
    n, d = col(n), col(d)
    # For d = 0: signum(n) * inf is +inf, -inf, or NaN (n = 0), which nanvl
    # turns into NULL; a NULL input makes both arms NULL.  Two arms keep the
    # generated code small where many ratios share one projection.
    quotient = F.when(d != 0, n / d).otherwise(F.signum(n) * F.lit(INF))
    return F.nanvl(quotient, F.lit(None).cast("double"))


def floor_zero(x: ColumnLike) -> Column:
    """Clip below at 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    x = col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def accuracy(abs_err: ColumnLike, actual: ColumnLike, floored: bool = True) -> Column:
    """``1 - abs_err / actual``; floored at 0 for item accuracies."""
    acc = F.lit(1.0) - ratio(abs_err, actual)
    return floor_zero(acc) if floored else acc


def minus(a: ColumnLike, b: ColumnLike) -> Column:
    """``a - b`` that is NULL when both are the same infinity (instead of NaN)."""
    a, b = col(a), col(b)
    return F.nanvl(a - b, F.lit(None).cast("double"))


def is_finite(x: ColumnLike) -> Column:
    """True for a non-NULL, non-NaN, finite double."""
    x = col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def month_start(ts: ColumnLike) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def as_date(value: Union[str, _dt.date]) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def midnight(day: Union[str, _dt.date]) -> Column:
    """The start of a day as a timestamp without a time zone, so that no session setting shifts it."""
    return F.to_timestamp_ntz(F.lit(f"{as_date(day)} 00:00:00"))


def add_months(day: _dt.date, k: int) -> _dt.date:
    """Calendar month arithmetic on a month start, done once on the driver."""
    m = day.year * 12 + (day.month - 1) + k
    return _dt.date(m // 12, m % 12 + 1, 1)


def report_month(as_of: Union[str, _dt.date]) -> _dt.date:
    """``M0``: the first day of the report month."""
    d = as_date(as_of)
    return _dt.date(d.year, d.month, 1)


def month_between(month: ColumnLike, as_of, lo: int, hi: int) -> Column:
    """Relative month window ``M+lo .. M+hi`` (inclusive)."""
    m0 = report_month(as_of)
    return col(month).between(F.lit(add_months(m0, lo)), F.lit(add_months(m0, hi)))


def month_is(month: ColumnLike, as_of, k: int) -> Column:
    return col(month) == F.lit(add_months(report_month(as_of), k))


def split_list(s: ColumnLike) -> Column:
    """Comma list to a de-duplicated array; exact text, no trimming.

    An empty or NULL list gives an empty array, while an empty entry inside a
    list (``'a,,b'``) is kept as ``''``.
    """
    s = col(s)
    return F.when(s.isNull() | (s == ""), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(s, ",", -1))
    )


def short_label(s: ColumnLike, max_len: int = 55, keep: int = 4) -> Column:
    """A value list unchanged up to ``max_len`` characters, else its first ``keep`` entries."""
    s = col(s)
    return F.when(F.length(s) > max_len, F.array_join(F.slice(F.split(s, ",", -1), 1, keep), ",")).otherwise(s)


def period_label(day: ColumnLike) -> Column:
    """Month label such as ``Jul-24``."""
    return F.date_format(col(day), "MMM-yy")


def format_pct(x: ColumnLike, digits: int = 1) -> Column:
    """``0.1234`` as ``12.3%``; non-finite values format as NULL."""
    x = col(x)
    return F.when(is_finite(x), F.concat(F.format_number(x * 100, digits), F.lit("%")))


def format_qty(x: ColumnLike) -> Column:
    """Whole number with thousands separators; non-finite values format as NULL."""
    x = col(x)
    return F.when(is_finite(x), F.format_number(x, 0))


def null_if_blank(x: ColumnLike) -> Column:
    x = col(x)
    return F.when(x.isNull() | (x == ""), F.lit(None).cast("string")).otherwise(x)


def stripped(name: str) -> Column:
    """The column without white space of any kind at its ends."""
    return F.regexp_replace(F.col(name), r"^\s+|\s+$", "")
