"""The named measures of the sales report, defined once.

A measure is either a base aggregate over fact lines or an exact ratio of
two base aggregates.  Ratios and distinct counts are always recomputed from
the lines of the group at hand, never added up from finer groups, because a
basket or a household spans many departments, weeks and stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql

MATCHED = "Has demographic match"
UNMATCHED = "No demographic match"


def _sales(null_as_zero: bool) -> Column:
    return F.coalesce(F.col("sales_value"), F.lit(0)) if null_as_zero else F.col("sales_value")


def _units(null_as_zero: bool) -> Column:
    return F.coalesce(F.col("quantity"), F.lit(0)) if null_as_zero else F.col("quantity")


def _cents(amount: Column | str) -> Column:
    """Sum of an amount in whole cents.

    A grouping keeps one running sum per measure for every basket it has met.  As a 64-bit number it takes a
    fourth of the memory of a wide decimal, and every total that a ratio can be taken of fits.
    """
    return F.sum(((F.col(amount) if isinstance(amount, str) else amount) * 100).cast(T.LongType()))


def _amount(cents: str, dtype: T.DecimalType) -> Column:
    """The amount that a sum made by :func:`_cents` stands for."""
    return (F.col(cents).cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(dtype)


# Base aggregates over fact lines, by name; each takes ``null_as_zero``.  Those of MONEY_TYPES are in cents.
BASE: dict[str, Callable[[bool], Column]] = {
    "total_sales": lambda z: _cents(_sales(z)),
    "units_sold": lambda z: F.sum(_units(z)),
    "basket_count": lambda z: F.count_distinct(F.col("basket_id")),
    "transaction_rows": lambda z: F.count(F.lit(1)),
    "total_discount_amount": lambda z: _cents("total_discount_amount"),
    "retail_discount_amount": lambda z: _cents("retail_discount_amount"),
    "coupon_discount_amount": lambda z: _cents("coupon_discount_amount"),
    "coupon_match_discount_amount": lambda z: _cents("coupon_match_discount_amount"),
    "estimated_gross_shelf_value": lambda z: _cents("estimated_gross_shelf_value"),
    "estimated_gross_margin": lambda z: _cents("estimated_gross_margin"),
    "household_count": lambda z: F.count_distinct(F.col("household_key")),
    "store_count": lambda z: F.count_distinct(F.col("store_id")),
    "product_count": lambda z: F.count_distinct(F.col("product_id")),
    "discounted_transaction_rows": lambda z: F.count_if(F.col("total_discount_amount") > 0),
    "flagged_transaction_rows": lambda z: F.count_if(F.col("row_quality_flag") != F.lit("OK")),
    "matched_household_count": lambda z: F.count_distinct(
        F.when(F.col("demographic_match_status") == F.lit(MATCHED), F.col("household_key"))
    ),
}


# name -> (numerator, denominator, places, numerator scale, denominator scale)
RATIOS: dict[str, tuple[str, str, int, int, int]] = {
    "average_basket_value": ("total_sales", "basket_count", 2, 2, 0),
    "discount_pressure_pct": ("total_discount_amount", "estimated_gross_shelf_value", 4, 2, 2),
    "estimated_margin_pct": ("estimated_gross_margin", "total_sales", 4, 2, 2),
    "average_selling_price": ("total_sales", "units_sold", 2, 2, 0),
    "average_units_per_basket": ("units_sold", "basket_count", 2, 0, 0),
    "sales_per_household": ("total_sales", "household_count", 2, 2, 0),
    "discounted_transaction_row_pct": ("discounted_transaction_rows", "transaction_rows", 4, 0, 0),
    "flagged_transaction_row_pct": ("flagged_transaction_rows", "transaction_rows", 4, 0, 0),
    "baskets_per_household": ("basket_count", "household_count", 2, 0, 0),
    "data_quality_pass_pct": ("passed_transaction_rows", "transaction_rows", 4, 0, 0),
    "demographic_coverage_pct": ("matched_household_count", "household_count", 4, 0, 0),
}

# The twenty headline KPIs, in report order.
KPI_NAMES: list[str] = [
    "total_sales",
    "units_sold",
    "basket_count",
    "transaction_rows",
    "average_basket_value",
    "total_discount_amount",
    "estimated_gross_shelf_value",
    "discount_pressure_pct",
    "estimated_gross_margin",
    "estimated_margin_pct",
    "household_count",
    "store_count",
    "product_count",
    "average_selling_price",
    "average_units_per_basket",
    "sales_per_household",
    "discounted_transaction_rows",
    "discounted_transaction_row_pct",
    "flagged_transaction_rows",
    "flagged_transaction_row_pct",
]

# Report-page measures beyond the twenty KPIs.
EXTRA_NAMES: list[str] = ["baskets_per_household", "data_quality_pass_pct", "demographic_coverage_pct"]

MEASURE_NAMES: list[str] = KPI_NAMES + EXTRA_NAMES

# Measures that need the household dimension's match status on each line.
NEEDS_MATCH_STATUS = {"demographic_coverage_pct"}


def _base_needed(names: Iterable[str]) -> list[str]:
    needed: list[str] = []
    for name in names:
        if name in RATIOS:
            num, den = RATIOS[name][0], RATIOS[name][1]
            parts = [num, den]
        else:
            parts = [name]
        for p in parts:
            if p == "passed_transaction_rows":
                p_list = ["transaction_rows", "flagged_transaction_rows"]
            else:
                p_list = [p]
            for q in p_list:
                if q not in needed:
                    needed.append(q)
    return needed


# Output types of the money measures, whatever precision their inputs had
# (sums of partial sums widen the decimal type).
MONEY_TYPES: dict[str, T.DecimalType] = {
    "total_sales": T.DecimalType(22, 2),
    "total_discount_amount": T.DecimalType(24, 2),
    "retail_discount_amount": T.DecimalType(24, 2),
    "coupon_discount_amount": T.DecimalType(24, 2),
    "coupon_match_discount_amount": T.DecimalType(24, 2),
    "estimated_gross_shelf_value": T.DecimalType(25, 2),
    "estimated_gross_margin": T.DecimalType(28, 2),
}


def measure_columns(names: Sequence[str]) -> list[Column]:
    """Columns computing ``names`` over a row of base aggregates."""
    out = []
    for name in names:
        if name in RATIOS:
            num, den, places, ns, ds = RATIOS[name]
            num_col = (
                F.col("transaction_rows") - F.col("flagged_transaction_rows")
                if num == "passed_transaction_rows"
                else F.col(num)
            )
            out.append(ratio(num_col, F.col(den), places, ns, ds).alias(name))
        elif name in MONEY_TYPES:
            out.append(F.col(name).cast(MONEY_TYPES[name]).alias(name))
        else:
            out.append(F.col(name))
    return out


def _with_amounts(sums: DataFrame) -> DataFrame:
    """Base aggregates with their money in its own types instead of cents."""
    return sums.withColumns({n: _amount(n, dtype) for n, dtype in MONEY_TYPES.items() if n in sums.columns})


#: Measures that count different values of a column; all others of BASE add up.
DISTINCT_OF = {"basket_count": "basket_id", "household_count": "household_key", "store_count": "store_id", "product_count": "product_id"}


def _joined(parts: Sequence[DataFrame], n_keys: int) -> DataFrame:
    """One row per group with the aggregates of all parts; their first ``n_keys`` columns are the group, NULL included."""
    if len(parts) == 1:
        return parts[0]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    keys, values = rows.columns[:n_keys], rows.columns[n_keys:]
    return rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*[F.max(v).alias(v) for v in values])


def aggregate_measures(
    lines: DataFrame,
    names: Sequence[str],
    by: Sequence[Column | str] = (),
    null_as_zero: bool = False,
    count_apart: bool = False,
) -> DataFrame:
    """Group fact lines by ``by`` and compute the named measures per group.

    ``null_as_zero`` sums NULL sales and quantity as 0, as the summary tables
    do, so their totals are never NULL.  Without grouping keys the result is
    one row, also over an empty input (counts 0, sums and ratios NULL).

    ``count_apart`` reads the lines once more for each count of different
    values, with no other column than that count needs.  Together, a grouping
    keeps and shuffles all sums beside every value it counts, and repeats the
    lines for each such count.  It pays off where the lines are stored, or
    where the counts don't need what makes the lines dear.
    """
    unknown = [n for n in names if n not in RATIOS and n not in BASE]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    needed = _base_needed(names)
    counted = [n for n in needed if n in DISTINCT_OF] if count_apart else []
    parts = [[n for n in needed if n not in counted], *[[n] for n in counted]]
    grouped = _joined([lines.groupBy(*by).agg(*[BASE[n](null_as_zero).alias(n) for n in part]) for part in parts if part], len(by))
    keys = [F.col(f"`{k}`") for k in grouped.columns[: len(by)]]
    return _with_amounts(grouped).select(*keys, *measure_columns(names))


def measures_at_all_levels(lines: DataFrame, names: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The named measures for every way of grouping by none, some or all of ``by``, from one read of the lines.

    ``level`` joins the columns a row is grouped by with '+', or is 'all'.
    Columns not grouped by are NULL there, and so is the group of lines
    without a value.  The 'all' row is there even without lines.

    Lines are first added up per group and per value that is counted, so the
    rows that are repeated for each level are few and narrow.
    """
    base = _base_needed(names)
    counted = [DISTINCT_OF[n] for n in base if n in DISTINCT_OF]
    sums = [n for n in base if n not in DISTINCT_OF]
    keys = [*by, *[c for c in counted if c not in by]]
    groups = lines.groupBy(*keys).agg(*[BASE[n](False).alias(n) for n in sums], F.lit(True).alias("_has_lines"))
    no_line = groups.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in groups.schema])
    values = [F.sum(n).alias(n) if n in sums else F.count_distinct(f"_{DISTINCT_OF[n]}").alias(n) for n in base]
    levels = (
        groups.union(no_line)
        .withColumns({f"_{c}": F.col(c) for c in counted})
        .cube(*by)
        .agg(*values, F.grouping_id().alias("_left_out"), F.count("_has_lines").alias("_groups"))
        .where((F.col("_groups") > 0) | (F.col("_left_out") == (1 << len(by)) - 1))
    )
    used = [F.when(F.col("_left_out").bitwiseAND(F.lit(1 << (len(by) - 1 - i))) == 0, F.lit(c)) for i, c in enumerate(by)]
    level = F.coalesce(F.nullif(F.concat_ws("+", *used), F.lit("")), F.lit("all"))
    return _with_amounts(levels).select(level.alias("level"), *by, *measure_columns(names))


def _base_sql(null_as_zero: bool) -> dict[str, str]:
    sales = "coalesce(sales_value, 0)" if null_as_zero else "sales_value"
    units = "coalesce(quantity, 0)" if null_as_zero else "quantity"
    return {
        "total_sales": f"CAST(sum({sales}) AS DECIMAL(22,2))",
        "units_sold": f"CAST(sum({units}) AS BIGINT)",
        "basket_count": "count(DISTINCT basket_id)",
        "transaction_rows": "count(*)",
        "total_discount_amount": "CAST(sum(total_discount_amount) AS DECIMAL(24,2))",
        "retail_discount_amount": "CAST(sum(retail_discount_amount) AS DECIMAL(24,2))",
        "coupon_discount_amount": "CAST(sum(coupon_discount_amount) AS DECIMAL(24,2))",
        "coupon_match_discount_amount": "CAST(sum(coupon_match_discount_amount) AS DECIMAL(24,2))",
        "estimated_gross_shelf_value": "CAST(sum(estimated_gross_shelf_value) AS DECIMAL(25,2))",
        "estimated_gross_margin": "CAST(sum(estimated_gross_margin) AS DECIMAL(28,2))",
        "household_count": "count(DISTINCT household_key)",
        "store_count": "count(DISTINCT store_id)",
        "product_count": "count(DISTINCT product_id)",
        "discounted_transaction_rows": "CAST(count_if(total_discount_amount > 0) AS BIGINT)",
        "flagged_transaction_rows": "CAST(count_if(row_quality_flag <> 'OK') AS BIGINT)",
        "matched_household_count": (
            f"count(DISTINCT CASE WHEN demographic_match_status = '{MATCHED}' THEN household_key END)"
        ),
        "passed_transaction_rows": "(count(*) - count_if(row_quality_flag <> 'OK'))",
    }


def measures_sql(names: Sequence[str], null_as_zero: bool = False) -> str:
    """DuckDB select list computing the named measures, for oracles."""
    base = _base_sql(null_as_zero)
    parts = []
    for name in names:
        if name in RATIOS:
            num, den, places, ns, ds = RATIOS[name]
            parts.append(f"{ratio_sql(base[num], base[den], places, ns, ds)} AS {name}")
        else:
            parts.append(f"{base[name]} AS {name}")
    return ",\n       ".join(parts)
