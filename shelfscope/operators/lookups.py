"""Reference tables derived from the raw data: store lookup and margin rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions import rules
from shelfscope.functions.cleaning import clean

NEW_STORE_NOTE = "Created from distinct store_id values in raw.transaction_data"


def new_store_rows(transactions: DataFrame, existing: DataFrame) -> DataFrame:
    """Stores that trade but are missing from ``existing``, labelled ``Store <id>``.

    The distinct store ids are aggregated map-side before the shuffle, so a
    store holding a large share of all lines costs no more than any other.
    """
    trading = transactions.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    missing = trading.join(existing.select("store_id"), "store_id", "left_anti")
    return missing.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        F.concat(F.lit("Store "), F.col("store_id").cast("string")).alias("store_label"),
        F.lit(NEW_STORE_NOTE).alias("source_note"),
        F.localtimestamp().alias("created_at"),
    )


def store_lookup_refresh(transactions: DataFrame, existing: DataFrame) -> DataFrame:
    """The lookup after adding every missing trading store.

    Existing rows win and stay unchanged (labels, notes and creation times),
    stores that stopped trading stay, and a second refresh adds nothing.
    """
    current = existing.select("store_id", "store_label", "source_note", "created_at")
    return current.unionByName(new_store_rows(transactions, existing))


def margin_assumptions(products: DataFrame) -> DataFrame:
    """One margin assumption row per distinct cleaned department.

    All product rows count, those with a NULL id included.
    """
    departments = products.select(clean("department").alias("department")).distinct()
    dept = F.col("department")
    return departments.select(
        dept,
        rules.margin_rate(dept).alias("estimated_margin_rate"),
        rules.assumption_basis(dept).alias("assumption_basis"),
        rules.confidence_level(dept).alias("confidence_level"),
        F.localtimestamp().alias("created_at"),
    )


def constraint_violations(
    df: DataFrame,
    key: str,
    not_null: dict[str, str],
    ranges: dict[str, tuple[str, object, object]],
    unique_name: str | None = None,
) -> DataFrame:
    """Violating row counts of a key, not-null and range constraints, one row per constraint.

    ``not_null`` maps a constraint name to its column; ``ranges`` maps a
    constraint name to (column, lowest, highest) with both bounds allowed.
    Every row of a key value seen more than once violates the key; NULL keys
    are left to a not-null constraint.  The result has ``constraint`` and
    ``violating_rows`` and is meant to be checked before a write.
    """
    unique_name = unique_name or f"{key}_unique"
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast(T.LongType()).alias("c0"))
    )
    checks = []
    for column in not_null.values():
        checks.append(F.count_if(F.col(column).isNull()))
    for column, low, high in ranges.values():
        c = F.col(column)
        checks.append(F.count_if(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))))
    names = [unique_name, *not_null, *ranges]
    counted = per_key.crossJoin(df.agg(*[c.alias(f"c{i + 1}") for i, c in enumerate(checks)]))
    stacked = ", ".join(f"'{name}', c{i}" for i, name in enumerate(names))
    return counted.selectExpr(f"stack({len(names)}, {stacked}) AS (`constraint`, violating_rows)").select(
        F.col("constraint"), F.col("violating_rows").cast(T.LongType())
    )


def margin_constraint_violations(margins: DataFrame) -> DataFrame:
    """The margin table's constraints: unique, non-NULL department; rate and basis present; rate in [0, 1]."""
    return constraint_violations(
        margins,
        key="department",
        not_null={
            "department_not_null": "department",
            "rate_not_null": "estimated_margin_rate",
            "basis_not_null": "assumption_basis",
        },
        ranges={"rate_between_0_and_1": ("estimated_margin_rate", 0, 1)},
        unique_name="department_unique",
    )


class ConstraintViolation(ValueError):
    """Raised when a table breaks its declared constraints and must not be written."""
