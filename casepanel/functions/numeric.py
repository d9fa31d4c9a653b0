"""Exact ratios rounded half away from zero.

Rounding a double is not exact (1.005 is stored below 1.005), so every rounded ratio is computed
in integers: both operands are read as decimals with six places, and for a ratio ``n * s / d``
kept to two places the result is ``sign * floor((2|n|*s*100 + |d|) / (2|d|)) / 100``.  A NULL
operand or a zero divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands are read as decimals with six places; a double keeps its shortest decimal text.
OPERAND_TYPE = "decimal(38,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_hundredths(numerator, denominator, scale: int = 1) -> Column:
    """``numerator * scale / denominator`` in hundredths, rounded half away from zero (bigint)."""
    n = _col(numerator).cast(OPERAND_TYPE)
    d = _col(denominator).cast(OPERAND_TYPE)
    top = F.lit(2) * F.abs(n) * F.lit(scale * 100) + F.abs(d)
    bottom = F.lit(2) * F.abs(d)
    # ``div`` on non-negative decimals is the exact floor of the quotient, as bigint.
    magnitude = F.call_function("div", top, bottom)
    signed = magnitude * F.signum(n).cast("bigint") * F.signum(d).cast("bigint")
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("bigint")).otherwise(signed)


def ratio(numerator, denominator, scale: int = 1) -> Column:
    """``numerator * scale / denominator`` rounded half away from zero to 2 places, as double."""
    return ratio_hundredths(numerator, denominator, scale).cast("double") / F.lit(100.0)


# Largest magnitude that keeps 2*|d| and 2*|n|*s*100 + |d| inside a signed 64-bit integer.
_LONG_LIMIT = 2 * 10 ** 18


def integer_ratio_hundredths(numerator, denominator, scale: int = 1) -> Column:
    """As :func:`ratio_hundredths` for integer operands, in 64-bit arithmetic when it fits.

    Rows whose operands could overflow fall back to the decimal form; both give the same value.
    """
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    factor = scale * 100
    fits = (F.abs(n) <= F.lit(_LONG_LIMIT // factor)) & (F.abs(d) <= F.lit(_LONG_LIMIT))
    fast = (F.call_function("div", F.lit(2) * F.abs(n) * F.lit(factor) + F.abs(d), F.lit(2) * F.abs(d))
            * F.signum(n).cast("bigint") * F.signum(d).cast("bigint"))
    return (F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("bigint"))
            .when(fits, fast)
            .otherwise(ratio_hundredths(n, d, scale)))


def integer_ratio(numerator, denominator, scale: int = 1) -> Column:
    """:func:`ratio` for integer operands (counts, populations), using 64-bit arithmetic."""
    return integer_ratio_hundredths(numerator, denominator, scale).cast("double") / F.lit(100.0)


def round_half_away(value, digits: int = 2) -> Column:
    """Round a number half away from zero on its decimal value and return a double."""
    return F.round(_col(value).cast(OPERAND_TYPE), digits).cast("double")
