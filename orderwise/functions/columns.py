"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwise.sources.tables import MONEY, NUM


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: "str | Column") -> Column:
    """A code or label compared after trimming and upper-casing."""
    return F.upper(F.trim(col(c)))


def clean(c: "str | Column") -> Column:
    """Trimmed text."""
    return F.trim(col(c))


def money(c: "str | Column") -> Column:
    return col(c).cast(MONEY)


def num(c: "str | Column") -> Column:
    return col(c).cast(NUM)


def round_money(c: "str | Column") -> Column:
    """Round half up to cents (Spark's ``round`` is HALF_UP on decimals)."""
    return F.round(col(c), 2).cast(MONEY)


def zero_if_null(c: "str | Column", kind=MONEY) -> Column:
    return F.coalesce(col(c), F.lit(0)).cast(kind)


def exact_div(numerator: "str | Column", denominator: "str | Column") -> Column:
    """Decimal quotient carried to 14 places, so a later half-up rounding to 2 or 4
    places matches exact arithmetic (plain decimal division keeps only 6)."""
    return col(numerator).cast("decimal(38,18)") / col(denominator).cast("decimal(20,4)")


def ratio(numerator: "str | Column", denominator: "str | Column", scale: int, kind=None) -> Column:
    """``round(numerator / denominator, scale)`` half up; 0 when the denominator is 0 or NULL."""
    d = col(denominator)
    out = F.when(d.isNull() | (d == 0), F.lit(0)).otherwise(F.round(exact_div(numerator, d), scale))
    return out.cast(kind) if kind is not None else out


def share(part: "str | Column", whole: "str | Column") -> Column:
    """``part / whole`` as a double; 0 when the whole is 0."""
    w = col(whole)
    return F.when(w.isNull() | (w == 0), F.lit(0.0)).otherwise(col(part).cast("double") / w.cast("double"))


def in_period(c: "str | Column", start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date period on a date column (or the date of a timestamp)."""
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def on_days(ts: "str | Column", start: dt.date, end: dt.date) -> Column:
    """A timestamp whose date lies in [start, end], written as a half-open range on
    the raw column so the bound can reach the Parquet scan."""
    ts = col(ts)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (ts >= ts_lit(lo)) & (ts < ts_lit(hi))


def whole_hours(start: "str | Column", end: "str | Column") -> Column:
    """Whole hours elapsed from ``start`` to ``end``."""
    return F.timestamp_diff("HOUR", col(start), col(end)).cast("bigint")


def epoch_micros(c: "str | Column") -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp, independent of the
    session time zone (so orderings and versions never shift with daylight saving)."""
    return F.timestamp_diff("MICROSECOND", ts_lit(dt.datetime(1970, 1, 1)), col(c))


def ts_lit(value: "dt.datetime | dt.date") -> Column:
    """A zone-less timestamp literal, built from text so no time zone is applied."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def isin_codes(c: "str | Column", values: Iterable) -> Column:
    """Trimmed upper-cased code in ``values``; a ``None`` in ``values`` admits NULL."""
    values = list(values)
    wanted = [v for v in values if v is not None]
    cond = code(c).isin(wanted) if wanted else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col(c).isNull()
    return cond


def not_kit_line(unit: "str | Column" = "unit") -> Column:
    """A line that is not a kit's own header line (unit KT); kits add up to their components."""
    return F.coalesce(code(unit) != F.lit("KT"), F.lit(True))


def glob_to_like(text: str) -> str:
    """A search text where '%' matches any run of characters and every other
    character stands for itself, as a LIKE pattern matching anywhere."""
    escaped = text.replace("\\", "\\\\").replace("_", "\\_")
    return f"%{escaped}%"


# Date display styles of the reports, keyed by their conventional style numbers:
# day/month/year, day month-name year, time, time with milliseconds, ISO date and time.
DATE_STYLES = {
    103: "dd/MM/yyyy",
    106: "dd MMM yyyy",
    108: "HH:mm:ss",
    114: "HH:mm:ss:SSS",
    120: "yyyy-MM-dd HH:mm:ss",
}


def format_date(c: "str | Column", style: int) -> Column:
    """A date or timestamp as display text in one of ``DATE_STYLES``."""
    return F.date_format(col(c), DATE_STYLES[style])
