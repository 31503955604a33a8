"""Exact numeric expressions: weighted means, rounding rules, suppression sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractwise.schemas import SUPPRESSED_SENTINEL


def scaled_integer(value: Column, decimals: int) -> Column:
    """A decimal with at most ``decimals`` places as an exact integer decimal(38,0)."""
    return (value * F.lit(10 ** decimals)).cast("decimal(38,0)")


def weighted_parts(value: Column, weight: Column, decimals: int) -> tuple[Column, Column]:
    """Numerator and denominator aggregates of a weighted mean, exact.

    Values are scaled to integers at the output precision; a NULL value or weight contributes
    nothing to either sum.  Both parts are plain sums, so Spark combines them map-side.
    """
    usable = value.isNotNull() & weight.isNotNull()
    w = weight.cast("decimal(38,0)")
    num = F.sum(F.when(usable, scaled_integer(value, decimals) * w))
    den = F.sum(F.when(usable, w))
    return num, den


def rounded_quotient(num: str, den: str, decimals: int, out_type: str) -> Column:
    """Columns ``num``/``den`` rounded half away from zero to ``decimals`` places, exactly.

    ``num`` is already scaled by 10**decimals.  Integer division (``div``) on decimal(38,0)
    avoids decimal division, whose result scale Spark truncates for wide operands.  A zero or
    NULL denominator gives NULL.
    """
    quotient = F.expr(
        f"((2 * abs(`{num}`) + abs(`{den}`)) div (2 * abs(`{den}`)))"
        f" * (CASE WHEN (`{num}` < 0) <> (`{den}` < 0) THEN -1 ELSE 1 END)")
    scaled = (quotient.cast("decimal(20,0)") / F.lit(10 ** decimals)).cast(out_type)
    return (F.when(F.col(den).isNull() | (F.col(den) == 0), F.lit(None).cast(out_type))
            .otherwise(scaled))


def round_half_even(x: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places the way NumPy and pandas do: rint after scaling."""
    factor = 10.0 ** decimals
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def round_half_up(x: Column, decimals: int) -> Column:
    """SQL rounding of a double (half away from zero)."""
    return F.round(x, decimals)


def null_sentinel(x: Column, sentinel: float = SUPPRESSED_SENTINEL) -> Column:
    """Suppressed (sentinel), NaN and NULL values all become NULL."""
    return F.when(x.isNull() | F.isnan(x) | (x == F.lit(sentinel)), F.lit(None)).otherwise(x)


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def coerce_number(text: Column, kind: str) -> Column:
    """Lenient numeric parse to a Spark type: text that is not a plain number, or does not fit, becomes
    NULL.  A whole number may be written with a fraction of zeros (``12.0``)."""
    number = F.when(text.rlike(NUMBER), text)
    if kind in ("double", "float") or kind.startswith("decimal"):
        return number.try_cast(kind)
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.cast("decimal(28,0)")).try_cast(kind)


def coerce_double(text: Column) -> Column:
    """:func:`coerce_number` to ``double``."""
    return coerce_number(text, "double")
