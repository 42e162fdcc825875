"""Small, JVM-side column expressions used across the operators.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0

# Raw text values that mean "no value" in the landed files.
MISSING_TEXT = ("", "NULL")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | date | str) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``), folded at plan time."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: datetime | date | str) -> Column:
    if isinstance(value, (datetime, date)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def null_text(c: str | Column) -> Column:
    """Empty text and the literal text ``NULL`` become SQL NULL; all else is kept."""
    c = col(c)
    return F.when(c.isin(*MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def _scaled_round(c: Column, places: int) -> Column:
    scale = float(10**places)
    return F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half(c: str | Column, places: int) -> Column:
    """Round half away from zero: ``round(round(x, 9) * 10^p) / 10^p``.

    Scaling before rounding makes the result independent of how the decimal
    value prints.  The first rounding to 9 places removes last-bit noise of
    floating-point sums, whose order depends on how the data was partitioned,
    so a mean that is exactly on a rounding tie (2.345 from scores with two
    decimals) rounds the same way on any cluster layout.
    """
    return _scaled_round(_scaled_round(col(c), 9), places)


def round_mean(c: str | Column, places: int) -> Column:
    """Rounding of a mean of group means; the same rule as :func:`round_half`."""
    return round_half(c, places)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(part: str | Column, total: str | Column, places: int | None = 2) -> Column:
    """100 × part / total, NULL when total is 0; rounded unless ``places`` is None."""
    value = safe_div(F.lit(100.0) * col(part).cast("double"), total)
    return value if places is None else round_half(value, places)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _diff_micros(start: str | Column, end: str | Column) -> Column:
    # Days and the time of day apart: zone-free times never pass through the session's
    # zone, where an hour may be missing or double.
    def of_day(c: Column) -> Column:
        return (F.hour(c) * 3600 + F.minute(c) * 60).cast("double") + F.extract(F.lit("SECOND"), c).cast("double")

    start, end = col(start), col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("double")
    return F.round((days * 86400.0 + of_day(end) - of_day(start)) * 1e6, 0)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``, microsecond precise."""
    return _diff_micros(start, end) / F.lit(_MICROS_PER_MINUTE)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``, microsecond precise."""
    return _diff_micros(start, end) / F.lit(_MICROS_PER_HOUR)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``, microsecond precise."""
    return _diff_micros(start, end) / F.lit(_MICROS_PER_DAY)


def weekday0(c: str | Column) -> Column:
    """Day of the week with Sunday 0 and Saturday 6."""
    return (F.dayofweek(col(c)) - F.lit(1)).cast("int")


def first_match(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """A CASE expression whose first true condition wins."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def rating(rate: str | Column, excellent: float, good: float, fair: float) -> Column:
    """Excellent / Good / Fair / Poor by descending thresholds (NULL rates are Poor)."""
    r = col(rate)
    return first_match(
        (r >= excellent, "Excellent"), (r >= good, "Good"), (r >= fair, "Fair"), otherwise="Poor"
    )


def right_closed_band(c: str | Column, edges: list[tuple[float, float, str]], include_lowest: bool = False) -> Column:
    """Label by right-closed intervals ``(lo, hi]``; values in no interval get NULL.

    With ``include_lowest`` the first interval is closed on the left too, so
    a value equal to the lowest edge (a score of exactly 0) gets the first label
    instead of NULL.
    """
    c = col(c)
    cases = []
    for i, (lo, hi, label) in enumerate(edges):
        low_ok = (c >= lo) if (include_lowest and i == 0) else (c > lo)
        cases.append((low_ok & (c <= hi), label))
    return first_match(*cases)
