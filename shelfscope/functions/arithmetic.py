"""Exact decimal ratios and the matching DuckDB expressions for oracles.

Ratios divide exact decimals and round once, half away from zero.  Both
operands are widened to ``DECIMAL(20, s)`` before dividing, which leaves
Spark at least 18 fractional digits in the quotient, so the final rounding
to 2 or 4 places never sees an earlier rounding.  A zero or NULL divisor
gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int, num_scale: int = 2, den_scale: int = 0) -> Column:
    """``round(num / den, places)`` as ``DECIMAL(18, places)``; NULL on a zero divisor.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands
    (2 for money, 0 for counts and units).
    """
    n = _col(num).cast(T.DecimalType(20, num_scale))
    d = _col(den).cast(T.DecimalType(20, den_scale))
    return F.round(F.try_divide(n, d), places).cast(T.DecimalType(18, places))


def ratio_sql(num: str, den: str, places: int, num_scale: int = 2, den_scale: int = 0) -> str:
    """DuckDB text of :func:`ratio`, in exact integer arithmetic.

    DuckDB divides decimals through doubles, so the oracle scales both sides
    to HUGEINT and rounds half away from zero with integer division.
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + places)})"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // NULLIF(2 * abs({b}), 0)))"
    unit = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST({unit} AS DECIMAL(18,{places})) AS DECIMAL(18,{places}))"


def round_sql(expr: str, places: int, scale: int) -> str:
    """DuckDB text rounding an exact decimal of ``scale`` to ``places``, half away from zero."""
    return ratio_sql(expr, "1", places, num_scale=scale, den_scale=0)

