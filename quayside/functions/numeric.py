"""Exact rounding and overflow-checked decimals.

Ratios are rounded half away from zero from the exact rational value, never
from an already rounded quotient: ``round(a / b, 2)`` on Spark decimals first
rounds the quotient to the division's result scale, which can round twice.
Integer arithmetic on decimal(38,0) avoids that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2, num_scale: int = 0) -> Column:
    """``round(num / den, scale)`` half away from zero, computed exactly.

    ``num`` is an integer or a decimal with ``num_scale`` fraction digits;
    ``den`` is a positive integer count.  Null when ``den`` is null or 0.
    The result is a decimal(38, scale).
    """
    n = _as_col(num)
    d = _as_col(den)
    # integer numerator a and denominator b with a / b == num / den
    a = (n * F.lit(10 ** num_scale)).cast(_WIDE)
    b = (d * F.lit(10 ** num_scale)).cast(_WIDE)
    two_pow = F.lit(2 * 10 ** scale).cast(_WIDE)
    x = (F.abs(a) * two_pow + b).cast(_WIDE)
    y = (F.lit(2).cast(_WIDE) * b).cast(_WIDE)
    # floor(x / y) for x >= 0, y > 0: subtracting the exact remainder leaves an
    # exact multiple, so the decimal division below cannot round
    q = ((x - x % y) / y).cast(_WIDE)
    signed = F.when(a < 0, -q).otherwise(q)
    value = (signed.cast(f"decimal(38,{scale})") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(value)


def checked_decimal(c: Column | str, precision: int = 12, scale: int = 2, label: str = "value") -> Column:
    """Cast to decimal(precision, scale), failing the job instead of nulling on overflow."""
    col = _as_col(c)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 1},0)")
    too_big = col.isNotNull() & (F.abs(col) >= limit)
    return F.when(
        too_big,
        F.raise_error(F.concat(F.lit(f"QUAYSIDE_OVERFLOW: {label} exceeds decimal({precision},{scale}): "),
                               col.cast("string"))),
    ).otherwise(col).cast(f"decimal({precision},{scale})")


def fits_decimal(c: Column | str, precision: int = 12, scale: int = 2, label: str = "value") -> Column:
    """A predicate that is true for every value that fits decimal(precision, scale) and fails the job for others."""
    col = _as_col(c)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 1},0)")
    message = F.concat(F.lit(f"QUAYSIDE_OVERFLOW: {label} exceeds decimal({precision},{scale}): "), col.cast("string"))
    return F.when(F.abs(col) >= limit, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
