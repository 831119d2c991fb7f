"""Label cleaning shared by the dimensions and the margin rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim spaces (U+0020 only) and turn an empty or NULL label into 'UNKNOWN'.

    Case, tabs, no-break spaces and every other character are kept, so
    'Deli' and 'DELI' remain different labels.
    """
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(UNKNOWN))


def is_blank(c: Column | str) -> Column:
    """True when a label is NULL, empty or made only of spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def trimmed_or(c: Column | str, fallback: Column) -> Column:
    """The space-trimmed value, or ``fallback`` when that is empty or NULL."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), fallback)


def clean_sql(expr: str) -> str:
    """DuckDB text of :func:`clean`, for oracles."""
    return f"coalesce(nullif(trim({expr}, ' '), ''), '{UNKNOWN}')"


def trimmed_or_sql(expr: str, fallback: str) -> str:
    """DuckDB text of :func:`trimmed_or`, for oracles."""
    return f"coalesce(nullif(trim({expr}, ' '), ''), {fallback})"
