"""Column expressions for the measures every analysis shares.

All of them are built from Spark SQL functions so they stay inside whole-stage
code generation; none calls back into Python.

Exactness: rates such as penetration are ratios of large integer sums. Rounding
a floating-point quotient can land on the wrong side of a half (23/160 as a
percent is 14.375 exactly, but 14.374999... as a double). The helpers here
round with integer arithmetic on ``decimal(38,0)`` instead, half away from
zero, and convert to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_LIMIT = float(2 ** 63)
_DEC = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio_units(num: Column | str, den: Column | str, places: int = 2,
                        factor: int = 100) -> Column:
    """``factor * num / den`` rounded half away from zero, in units of 10^-places.

    Returns an exact ``decimal(38,0)`` count of units (e.g. hundredths of a
    percent), or NULL when ``den`` is 0 or either side is NULL.
    """
    n = _col(num).cast(_DEC)
    d = _col(den).cast(_DEC)
    scaled = F.abs(n) * F.lit(str(factor * 10 ** places)).cast(_DEC)
    mag = F.abs(d)
    rem = scaled % mag
    whole = ((scaled - rem) / mag).cast(_DEC)
    bump = F.when(rem * F.lit(2) >= mag, F.lit(1)).otherwise(F.lit(0)).cast(_DEC)
    sign = (F.signum(n) * F.signum(d)).cast(_DEC)
    units = ((whole + bump) * sign).cast(_DEC)
    return F.when(d != 0, units)


def units_to_double(units: Column, places: int = 2) -> Column:
    """Turn an exact count of 10^-places units into the nearest double."""
    return units.cast("double") / F.lit(float(10 ** places))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2,
                  factor: int = 100) -> Column:
    """Exact ``factor * num / den`` rounded half away from zero, as double.

    With the defaults this is a percentage to two places; NULL when the
    denominator is 0.
    """
    return units_to_double(rounded_ratio_units(num, den, places, factor), places)


def percent_change(new: Column | str, old: Column | str, places: int = 2) -> Column:
    """``100 * (new - old) / old``, exact, rounded half away from zero.

    NULL when ``old`` is 0 or either value is NULL.
    """
    new_c, old_c = _col(new), _col(old)
    return rounded_ratio(new_c.cast(_DEC) - old_c.cast(_DEC), old_c, places)


def growth_rate(start: Column | str, end: Column | str, years: int) -> Column:
    """Compound annual growth ``(end / start) ^ (1 / years) - 1`` as a double.

    Defined only when ``start > 0`` and ``end >= 0``; otherwise NULL (a zero or
    negative base has no meaningful root, and Spark would return NaN).
    """
    if years <= 0:
        raise ValueError("the growth span must be at least one year")
    s, e = _col(start), _col(end)
    ratio = e.cast("double") / s.cast("double")
    return F.when((s > 0) & (e >= 0), F.pow(ratio, F.lit(1.0 / years)) - F.lit(1.0))


def whole_percent(rate: Column | str) -> Column:
    """A growth fraction as a whole percent, rounded half away from zero."""
    return F.round(_col(rate) * F.lit(100.0), 0).cast("long")


def compound(amount: Column | str, rate: Column | str, years: int) -> Column:
    """``amount * (1 + rate) ^ years`` rounded to a whole number, as long.

    NULL when the rate is NULL or the result does not fit in a long.
    """
    value = F.round(_col(amount).cast("double")
                    * F.pow(F.lit(1.0) + _col(rate), F.lit(float(years))), 0)
    fits = (F.abs(value) < F.lit(LONG_LIMIT)) & ~F.isnan(value)
    return F.when(fits, value.cast("long"))


def month_name(date: Column | str) -> Column:
    """Full English month name, e.g. ``September``."""
    return F.date_format(_col(date), "MMMM")


def scaled_label(amount: Column | str, divisor: int, suffix: str) -> Column:
    """``amount / divisor`` to one decimal place, half away from zero, with a unit.

    Plain decimal notation (no exponent, no grouping commas), e.g. ``25.0 M``.
    NULL in gives NULL out.
    """
    units = rounded_ratio_units(amount, F.lit(divisor), places=1, factor=1)
    text = (units.cast("decimal(38,0)") / F.lit(10)).cast("decimal(38,1)").cast("string")
    return F.concat(text, F.lit(suffix))
