"""Column expressions shared by the operators.

All are built from Spark's built-in functions so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Comparison key for names: lower case, trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when earlier).

    10:00:59 to 10:01:00 crosses one boundary, so both ends are truncated to
    the minute before taking the difference.
    """
    s = F.unix_seconds(F.date_trunc("minute", col(start)))
    e = F.unix_seconds(F.date_trunc("minute", col(end)))
    return ((e - s) / F.lit(60)).cast("long")


def round_ratio_half_up(n: str | Column, d: str | Column, places: int) -> Column:
    """Round the exact ratio n/d to ``places`` decimals, halves away from zero.

    Works on integers so no binary fraction is rounded twice; returns a double.
    """
    scale = 10**places
    n = col(n).cast("long")
    d = col(d).cast("long")
    mag = F.abs(n) * F.lit(2 * scale) + d
    den = d * F.lit(2)
    # (mag - mag % den) is a multiple of den, so the decimal quotient is exact.
    q = ((mag - mag % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(scale))).cast("double")


def fmt1(c: str | Column) -> Column:
    """A number as text with one decimal, as Python's ``f"{x:.1f}"`` prints it.

    The exact binary value is rounded half to even, so 0.25 prints ``0.2``.
    """
    return F.regexp_replace(F.format_number(col(c).cast("double"), 1), ",", "")


def float_text(c: str | Column) -> Column:
    """A double as Python's ``str(float)`` prints it for plain values (1.0, 0.25)."""
    x = col(c).cast("double")
    whole = F.concat(x.cast("long").cast("string"), F.lit(".0"))
    return F.when(x == F.floor(x), whole).otherwise(x.cast("string"))


def capitalize(c: str | Column) -> Column:
    """First character upper case, the rest lower case."""
    s = col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def iso_utc(c: str | Column) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; fraction only when non-zero."""
    ts = col(c)
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours between two instants, to the microsecond."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(3_600_000_000.0)


def add_hours(ts: str | Column, hours: str | Column) -> Column:
    """An instant plus a (fractional) number of hours, exact to the microsecond."""
    micros = F.round(col(hours).cast("double") * F.lit(3_600_000_000.0)).cast("long")
    return F.timestamp_micros(F.unix_micros(col(ts)) + micros)


def map_lookup(key: str | Column, table: Mapping, default) -> Column:
    """Value of ``key`` in a small constant mapping, or ``default``."""
    expr = None
    for k, v in table.items():
        cond = col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def like_contains(c: str | Column, text: str) -> Column:
    """Case-insensitive ``%text%`` match where ``%`` and ``_`` in text are wildcards.

    Every other character is literal: a backslash is doubled because Spark's
    LIKE uses it as the escape character.
    """
    pattern = "%" + text.replace("\\", "\\\\") + "%"
    return F.ilike(col(c), F.lit(pattern))
