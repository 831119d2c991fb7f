"""Department margin assumptions: ordered substring rules.

The first rule whose fragment occurs in the cleaned department label, in any
case, gives both the rate and its explanation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.cleaning import UNKNOWN

# One rule per line, in matching order: label fragments, rate, and why that rate.
MARGIN_RULES: list[tuple[tuple[str, ...], Decimal, str]] = [
    (("KIOSK", "GAS"), Decimal("0.0800"), "Fuel and kiosk sales leave a thin margin"),
    (("MEAT",), Decimal("0.2200"), "Meat margin net of shrink and cutting"),
    (("GROCERY",), Decimal("0.2500"), "Shelf-stable grocery margin"),
    (("SEAFOOD",), Decimal("0.2500"), "Seafood margin net of spoilage"),
    (("PRODUCE",), Decimal("0.3500"), "Fruit and vegetable margin"),
    (("DELI",), Decimal("0.3500"), "Deli counter margin"),
    (("PASTRY",), Decimal("0.4000"), "Bakery and pastry margin"),
    (("FLORAL",), Decimal("0.4500"), "Flower and plant margin"),
    (("COSMETIC",), Decimal("0.4000"), "Cosmetics margin"),
    (("DRUG",), Decimal("0.3200"), "Drugstore goods margin"),
]
RATE_RULES = [(fragments, rate) for fragments, rate, _ in MARGIN_RULES]
BASIS_RULES = [(fragments, basis) for fragments, _, basis in MARGIN_RULES]
DEFAULT_RATE = Decimal("0.2500")
DEFAULT_BASIS = "General retail margin, as no department rule applies"

# Confidence is low for fuel and kiosk labels and for an unknown department.
LOW_CONFIDENCE_FRAGMENTS = ("KIOSK", "GAS")


def _matches(label: Column, fragments: tuple[str, ...]) -> Column:
    cond = None
    for frag in fragments:
        test = label.ilike(f"%{frag}%")
        cond = test if cond is None else (cond | test)
    return cond


def margin_rate(label: Column | str, rules=RATE_RULES, default=DEFAULT_RATE) -> Column:
    """Rate of a cleaned department label as ``DECIMAL(5,4)``.

    Given a column name, the rule chain is one SQL expression (planned in a
    single call); given a Column, it is built from Column operations.
    """
    if isinstance(label, str) and rules is RATE_RULES and default == DEFAULT_RATE:
        return F.expr(margin_rate_sql(f"`{label}`"))
    if isinstance(label, str):
        label = F.col(label)
    expr = None
    for fragments, rate in rules:
        value = F.lit(rate).cast(T.DecimalType(5, 4))
        cond = _matches(label, fragments)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = F.lit(default).cast(T.DecimalType(5, 4))
    return fallback if expr is None else expr.otherwise(fallback)


def assumption_basis(label: Column, rules=BASIS_RULES, default=DEFAULT_BASIS) -> Column:
    """Explanation of the rule that set a department's rate."""
    expr = None
    for fragments, text in rules:
        cond = _matches(label, fragments)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def confidence_level(label: Column) -> Column:
    """'Low' for 'UNKNOWN' and fuel or kiosk labels, else 'Medium'."""
    low = (label == F.lit(UNKNOWN)) | _matches(label, LOW_CONFIDENCE_FRAGMENTS)
    return F.when(low, F.lit("Low")).otherwise(F.lit("Medium"))


def margin_rate_sql(label: str) -> str:
    """DuckDB text of the rate chain, for oracles."""
    parts = []
    for fragments, rate in RATE_RULES:
        cond = " OR ".join(f"{label} ILIKE '%{f}%'" for f in fragments)
        parts.append(f"WHEN {cond} THEN CAST({rate} AS DECIMAL(5,4))")
    return f"(CASE {' '.join(parts)} ELSE CAST({DEFAULT_RATE} AS DECIMAL(5,4)) END)"
