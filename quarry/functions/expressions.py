"""Scalar column expressions: safe ratios, rounding modes, range labels and month names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar month names in Russian, nominative case, January to December.
RUSSIAN_MONTHS = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL instead of an error when the denominator is 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    # scaled first: 100 * 23 / 160 is 14.375, but 100 * (23 / 160) falls short of it and rounds down
    scaled = num * F.lit(float(scale)) if scale != 1.0 else num
    return F.try_divide(scaled, F.when(den != 0, den))


def integer_percent(part, total) -> Column:
    """``100 * part div total``: a non-negative percentage truncated to an integer; NULL when total is 0."""
    scaled = _col(part).cast("long") * F.lit(100)
    den = _col(total).cast("long")
    return F.when(den != 0, F.floor(scaled / den)).cast("int")


def round_half_up(x, digits: int = 2) -> Column:
    """Round to ``digits`` places with halves away from zero (Spark's ``round``)."""
    return F.round(_col(x), digits)


def round_half_even(x, digits: int = 1) -> Column:
    """Round to ``digits`` places with halves to the even neighbour (banker's rounding)."""
    return F.bround(_col(x), digits)


def case_label(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first matching condition, else ``default`` (a NULL input takes the default)."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def bucket_ranges(x, bands: Sequence[tuple[float, float, str]], null_label: str, default: str) -> Column:
    """Label closed ranges ``lo <= x <= hi``; NULL gets ``null_label``, everything else ``default``."""
    c = _col(x)
    expr = F.when(c.isNull(), F.lit(null_label))
    for lo, hi, label in bands:
        expr = expr.when(c.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit(default))


def month_name(month, names: Sequence[str] = RUSSIAN_MONTHS) -> Column:
    """Month number 1-12 to its name from ``names``."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))


def add_days_rounded(date, days) -> Column:
    """``date`` plus a fractional number of days, rounded to whole days with halves to even."""
    return F.date_add(_col(date), F.bround(_col(days), 0).cast("int"))


def hours_between(start, end) -> Column:
    """Hours with fractions from one timestamp without time zone to a later one."""
    passed = _col(end) - _col(start)
    parts = {"DAY": 24.0, "HOUR": 1.0, "MINUTE": 1 / 60, "SECOND": 1 / 3600}
    return sum(F.date_part(F.lit(part), passed).cast("double") * hours for part, hours in parts.items())


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                             right_keys: Sequence[str] | None = None) -> Column | None:
    """Equality on all keys where NULL matches NULL, for joining grouped results back."""
    right_keys = list(right_keys or keys)
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond
