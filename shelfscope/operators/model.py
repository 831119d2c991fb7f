"""The star model: four dimensions and the sales fact.

Dimensions are deduplicated and cleaned; the fact keeps exactly one row per
raw transaction line (repeats included) and adds normalized discounts, gross
shelf value, discount pressure, department, an estimated margin and a
quality flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql, round_sql
from shelfscope.functions.cleaning import clean, clean_sql, trimmed_or, trimmed_or_sql
from shelfscope.functions.measures import MATCHED, UNMATCHED
from shelfscope.functions.rules import DEFAULT_RATE, margin_rate, margin_rate_sql

DEFAULT_STORE_NOTE = "Created from transaction store IDs"

PRODUCT_TIEBREAK = [
    "manufacturer",
    "department",
    "brand",
    "commodity_desc",
    "sub_commodity_desc",
    "curr_size_of_product",
]
DEMOGRAPHIC_TIEBREAK = [
    "classification_1",
    "classification_2",
    "classification_3",
    "homeowner_desc",
    "classification_5",
    "classification_4",
    "kid_category_desc",
]

# Household dimension label columns: (output name, raw column).
HOUSEHOLD_LABELS = [
    ("age_group", "classification_1"),
    ("demographic_classification_2", "classification_2"),
    ("demographic_classification_3", "classification_3"),
    ("homeowner_desc", "homeowner_desc"),
    ("demographic_classification_5", "classification_5"),
    ("demographic_classification_4", "classification_4"),
    ("kid_category_desc", "kid_category_desc"),
]

FACT_COLUMNS = [
    "household_key",
    "basket_id",
    "day",
    "week_no",
    "product_id",
    "store_id",
    "trans_time",
    "quantity",
    "sales_value",
    "retail_disc",
    "coupon_disc",
    "coupon_match_disc",
    "retail_discount_amount",
    "coupon_discount_amount",
    "coupon_match_discount_amount",
    "total_discount_amount",
    "estimated_gross_shelf_value",
    "discount_pressure_pct",
    "department",
    "estimated_margin_rate",
    "estimated_gross_margin",
    "row_quality_flag",
]


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one row per non-NULL ``key``: the first by ``order``, ascending, NULLs last.

    Strings compare by code point.  As a grouping the result is known to hold
    each key once, so a left join to it is dropped where no column is read.
    """
    others = [c for c in df.columns if c != key and c not in order]
    ranked = [part for c in [*order, *others] if c != key for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*ranked)).alias("first"))
    return first.select(*[F.col(key) if c == key else F.col(f"first.{c}").alias(c) for c in df.columns])


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: one cleaned row per non-NULL product id."""
    survivors = first_per_key(products, "product_id", PRODUCT_TIEBREAK)
    return survivors.select(
        "product_id",
        "manufacturer",
        clean("department").alias("department"),
        clean("brand").alias("brand"),
        clean("commodity_desc").alias("commodity_desc"),
        clean("sub_commodity_desc").alias("sub_commodity_desc"),
        clean("curr_size_of_product").alias("product_size"),
    )


def dim_demographics(demographics: DataFrame) -> DataFrame:
    """Demographic dimension: one cleaned row per non-NULL household key."""
    survivors = first_per_key(demographics, "household_key", DEMOGRAPHIC_TIEBREAK)
    return survivors.select(
        "household_key",
        *[clean(raw).alias(name) for name, raw in HOUSEHOLD_LABELS],
    )


def dim_household(transactions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every shopping household, with demographics or 'UNKNOWN', and its match status.

    Households are deduplicated before joining, so the busiest households add
    nothing to the join; demographic households that never shop drop out.
    """
    shoppers = transactions.select("household_key").where(F.col("household_key").isNotNull()).distinct()
    demo = dim_demographics(demographics).withColumn("_matched", F.lit(True))
    joined = shoppers.join(demo, "household_key", "left")
    return joined.select(
        "household_key",
        *[F.coalesce(F.col(name), F.lit("UNKNOWN")).alias(name) for name, _ in HOUSEHOLD_LABELS],
        F.when(F.col("_matched"), F.lit(MATCHED)).otherwise(F.lit(UNMATCHED)).alias("demographic_match_status"),
    )


def dim_store(lookup: DataFrame) -> DataFrame:
    """Store dimension: trimmed labels and notes, with defaults for blanks."""
    return lookup.where(F.col("store_id").isNotNull()).select(
        "store_id",
        trimmed_or("store_label", F.concat(F.lit("Store "), F.col("store_id").cast("string"))).alias("store_label"),
        trimmed_or("source_note", F.lit(DEFAULT_STORE_NOTE)).alias("source_note"),
    )


def calendar_columns(day: Column, week: Column) -> list[Column]:
    """Labels, retail weekday, retail year and week in year of a (day, week) pair.

    ``%`` keeps the dividend's sign, so day 0 is weekday 0 and week 0 is week
    0 of year 1.
    """
    return [
        F.concat(F.lit("Day "), day.cast("string")).alias("day_label"),
        F.concat(F.lit("Week "), week.cast("string")).alias("week_label"),
        ((day - 1) % 7 + 1).cast("int").alias("retail_day_of_week"),
        F.when(week <= 52, F.lit(1)).otherwise(F.ceil(week / F.lit(52))).cast("int").alias("retail_year"),
        ((week - 1) % 52 + 1).cast("int").alias("retail_week_in_year"),
    ]


def dim_calendar(transactions: DataFrame) -> DataFrame:
    """Retail calendar: each observed non-NULL (day, week) pair."""
    pairs = (
        transactions.select("day", "week_no")
        .where(F.col("day").isNotNull() & F.col("week_no").isNotNull())
        .distinct()
    )
    return pairs.select("day", "week_no", *calendar_columns(F.col("day"), F.col("week_no")))


def with_discounts(transactions: DataFrame) -> DataFrame:
    """Add positive discount amounts, their total, gross shelf value and pressure.

    NULL inputs count as 0.  A positive raw discount is still a discount.
    Pressure is 0 on a line whose gross value is 0.
    """
    zero = F.lit(0).cast(T.DecimalType(12, 2))

    def amount(c: str) -> Column:
        return F.abs(F.coalesce(F.col(c), zero)).cast(T.DecimalType(12, 2))

    total = (F.col("retail_discount_amount") + F.col("coupon_discount_amount") + F.col("coupon_match_discount_amount"))
    gross = F.coalesce(F.col("sales_value"), zero) + F.col("total_discount_amount")
    return (
        transactions.withColumns(
            {
                "retail_discount_amount": amount("retail_disc"),
                "coupon_discount_amount": amount("coupon_disc"),
                "coupon_match_discount_amount": amount("coupon_match_disc"),
            }
        )
        .withColumn("total_discount_amount", total.cast(T.DecimalType(14, 2)))
        .withColumn("estimated_gross_shelf_value", gross.cast(T.DecimalType(15, 2)))
        .withColumn("discount_pressure_pct", line_pressure())
    )


def line_pressure() -> Column:
    """Total discount / gross shelf value of a line, 4 places half away from zero; 0 when gross is 0.

    Both amounts are whole cents below 10**15, so the quotient is rounded
    exactly with 64-bit integer division instead of decimal division, which
    matters when it runs once per line.
    """
    t = (F.col("total_discount_amount") * 100).cast(T.LongType())
    g = (F.col("estimated_gross_shelf_value") * 100).cast(T.LongType())
    half_up = F.expr(
        "div(abs(CAST(total_discount_amount * 100 AS BIGINT)) * 20000"
        " + abs(CAST(estimated_gross_shelf_value * 100 AS BIGINT)),"
        " 2 * abs(CAST(estimated_gross_shelf_value * 100 AS BIGINT)))"
    )
    ten_thousandths = half_up * F.signum(t).cast(T.LongType()) * F.signum(g).cast(T.LongType())
    pressure = (ten_thousandths.cast(T.DecimalType(19, 0)) * F.lit(Decimal("0.0001"))).cast(T.DecimalType(18, 4))
    return F.when(g == 0, F.lit(0).cast(T.DecimalType(18, 4))).otherwise(pressure)


def quality_flag() -> Column:
    """The first failing line rule, or 'OK'.  NULL measures and outliers pass."""
    keys = ["household_key", "basket_id", "product_id", "store_id", "day", "week_no"]
    missing = None
    for k in keys:
        missing = F.col(k).isNull() if missing is None else (missing | F.col(k).isNull())
    q, s = F.col("quantity"), F.col("sales_value")
    return (
        F.when(missing, F.lit("Missing key field"))
        .when(q < 0, F.lit("Negative quantity"))
        .when(s < 0, F.lit("Negative sales value"))
        .when(q == 0, F.lit("Zero quantity"))
        .when(s == 0, F.lit("Zero sales value"))
        .otherwise(F.lit("OK"))
    )


def with_quality_flag(transactions: DataFrame) -> DataFrame:
    """Label each line with its first failing rule; nothing is removed."""
    return transactions.withColumn("row_quality_flag", quality_flag())


def product_rates(products_dim: DataFrame, margins: DataFrame) -> DataFrame:
    """Each product's department and margin rate.

    The rates are attached at product grain, so the fact joins one narrow
    table on ``product_id`` and is never shuffled by department (a few
    departments hold most lines).
    """
    rates = margins.select("department", "estimated_margin_rate")
    return products_dim.select("product_id", "department").join(rates, "department", "left")


def rule_rates(products_dim: DataFrame) -> DataFrame:
    """Each product's department and the rate the margin rules give that department.

    The margin table is derived from the cleaned departments with the same
    rules, so this equals joining it, without building and shipping it.
    """
    return products_dim.select(
        "product_id", "department", margin_rate("department").alias("estimated_margin_rate")
    )


def line_margin(rate: F.Column) -> F.Column:
    """Estimated margin of a line at a rate, rounded on the line."""
    sales = F.coalesce(F.col("sales_value"), F.lit(0).cast(T.DecimalType(12, 2)))
    return F.round(sales * rate, 2).cast(T.DecimalType(18, 2))


def shuffled_anew(rows: DataFrame) -> DataFrame:
    """The same rows, with their present distribution forgotten.

    Spark splits the lines of a very popular product among tasks only where
    both sides of a join are shuffled for it, not where one side still lies
    as its grouping left it.  Merging into more partitions than there are
    moves nothing, but makes a join that shuffles its lines shuffle these
    (few) rows too.  A broadcast join is not affected.
    """
    return rows.coalesce(1 << 20)


def with_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add department and margin rate (0.2500 without a department); products missing from the dimension have no department."""
    joined = transactions.join(shuffled_anew(rates), "product_id", "left")
    rate = F.coalesce(F.col("estimated_margin_rate"), F.lit(DEFAULT_RATE).cast(T.DecimalType(5, 4)))
    return joined.withColumn("estimated_margin_rate", rate.cast(T.DecimalType(5, 4)))


def with_margin(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add department, margin rate and line margin.

    The margin is rounded on each line, then summed by the reports.
    """
    return with_rates(transactions, rates).withColumn("estimated_gross_margin", line_margin(F.col("estimated_margin_rate")))


def margin_changes(transactions: DataFrame, products_dim: DataFrame, margins: DataFrame, edited: DataFrame) -> DataFrame:
    """Estimated margin per department with two margin tables, and the difference.

    Lines without a department are reported as UNKNOWN and keep the default rate under both tables.
    """
    new_rates = edited.select("department", F.col("estimated_margin_rate").alias("edited_rate"))
    rates = product_rates(products_dim, margins).join(new_rates, "department", "left")
    lines = with_margin(transactions.select("product_id", "sales_value"), rates)
    default = F.lit(DEFAULT_RATE).cast(T.DecimalType(5, 4))
    summed = lines.groupBy(F.coalesce("department", F.lit("UNKNOWN")).alias("department")).agg(
        F.sum(F.coalesce("sales_value", F.lit(0))).cast(T.DecimalType(22, 2)).alias("total_sales"),
        F.sum("estimated_gross_margin").cast(T.DecimalType(28, 2)).alias("original_margin"),
        F.sum(line_margin(F.coalesce("edited_rate", default))).cast(T.DecimalType(28, 2)).alias("edited_margin"),
    )
    change = (F.col("edited_margin") - F.col("original_margin")).cast(T.DecimalType(29, 2))
    return summed.withColumn("margin_change", change)


def lines_with_rates(
    transactions: DataFrame,
    products_dim: DataFrame,
    margins: DataFrame | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Raw lines with what the fact needs of their product, from which :func:`fact_of` works out the rest.

    Without ``margins`` the rates come from the margin rules themselves;
    with a margin table, each product's department is looked up in it.
    ``attributes`` are further product columns that the same join brings.
    """
    if margins is None:
        rates = rule_rates(products_dim)
    else:
        rates = product_rates(products_dim, margins)
    more = [c for c in attributes if c not in FACT_COLUMNS]
    if more:
        rates = rates.join(products_dim.select("product_id", *more), "product_id", "left")
    return with_rates(transactions, rates)


def fact_of(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """The fact's columns for lines that have their department and rate; each row depends on its own line only."""
    margin = line_margin(F.col("estimated_margin_rate"))
    more = [c for c in attributes if c not in FACT_COLUMNS]
    return with_quality_flag(with_discounts(lines.withColumn("estimated_gross_margin", margin))).select(*FACT_COLUMNS, *more)


def fact_sales(
    transactions: DataFrame,
    products_dim: DataFrame,
    margins: DataFrame | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """The sales fact: one row per raw line with discounts, margin and flag; arguments as in :func:`lines_with_rates`.

    Lines are joined as they were read, and everything else is worked out
    after that: a join that has to shuffle them then moves no derived column.
    """
    return fact_of(lines_with_rates(transactions, products_dim, margins, attributes), attributes)


# DuckDB text of the model, as common table expressions over the raw tables
# (transaction_data, product, hh_demographic, store_lookup).  Oracles of the
# reports start from these.

def _order_sql(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


DIM_PRODUCT_SQL = f"""
SELECT product_id, manufacturer,
       {clean_sql('department')} AS department, {clean_sql('brand')} AS brand,
       {clean_sql('commodity_desc')} AS commodity_desc, {clean_sql('sub_commodity_desc')} AS sub_commodity_desc,
       {clean_sql('curr_size_of_product')} AS product_size
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_order_sql(PRODUCT_TIEBREAK)}) AS rn
      FROM product WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

DIM_DEMOGRAPHICS_SQL = f"""
SELECT household_key, {', '.join(f"{clean_sql(raw)} AS {name}" for name, raw in HOUSEHOLD_LABELS)}
FROM (SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY {_order_sql(DEMOGRAPHIC_TIEBREAK)}) AS rn
      FROM hh_demographic WHERE household_key IS NOT NULL)
WHERE rn = 1
"""

DIM_HOUSEHOLD_SQL = f"""
WITH demo AS ({DIM_DEMOGRAPHICS_SQL}),
shoppers AS (SELECT DISTINCT household_key FROM transaction_data WHERE household_key IS NOT NULL)
SELECT s.household_key,
       {', '.join(f"coalesce(d.{name}, 'UNKNOWN') AS {name}" for name, _ in HOUSEHOLD_LABELS)},
       CASE WHEN d.household_key IS NOT NULL THEN '{MATCHED}' ELSE '{UNMATCHED}' END AS demographic_match_status
FROM shoppers s LEFT JOIN demo d ON s.household_key = d.household_key
"""

STORE_LOOKUP_REFRESH_SQL = """
SELECT store_id, store_label, source_note, created_at FROM store_lookup
UNION ALL
SELECT DISTINCT t.store_id, 'Store ' || CAST(t.store_id AS VARCHAR),
       'Created from distinct store_id values in raw.transaction_data', CAST(NULL AS TIMESTAMP)
FROM transaction_data t
WHERE t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM store_lookup)
"""

DIM_STORE_SQL = f"""
SELECT store_id,
       {trimmed_or_sql('store_label', "'Store ' || CAST(store_id AS VARCHAR)")} AS store_label,
       {trimmed_or_sql('source_note', f"'{DEFAULT_STORE_NOTE}'")} AS source_note
FROM ({STORE_LOOKUP_REFRESH_SQL})
WHERE store_id IS NOT NULL
"""

DIM_CALENDAR_SQL = """
SELECT day, week_no, 'Day ' || CAST(day AS VARCHAR) AS day_label, 'Week ' || CAST(week_no AS VARCHAR) AS week_label,
       CAST((day - 1) % 7 + 1 AS INTEGER) AS retail_day_of_week,
       CAST(CASE WHEN week_no <= 52 THEN 1 ELSE ceil(week_no / 52) END AS INTEGER) AS retail_year,
       CAST((week_no - 1) % 52 + 1 AS INTEGER) AS retail_week_in_year
FROM (SELECT DISTINCT day, week_no FROM transaction_data WHERE day IS NOT NULL AND week_no IS NOT NULL)
"""

MARGINS_SQL = f"""
SELECT department, {margin_rate_sql('department')} AS estimated_margin_rate
FROM (SELECT DISTINCT {clean_sql('department')} AS department FROM product)
"""

_DISC = "CAST(abs(coalesce({c}, 0)) AS DECIMAL(12,2))"

FACT_SALES_SQL = f"""
WITH dp AS ({DIM_PRODUCT_SQL}), mg AS ({MARGINS_SQL}),
rates AS (SELECT dp.product_id, dp.department, mg.estimated_margin_rate FROM dp LEFT JOIN mg ON dp.department = mg.department),
d AS (
  SELECT t.*, {_DISC.format(c='t.retail_disc')} AS retail_discount_amount,
         {_DISC.format(c='t.coupon_disc')} AS coupon_discount_amount,
         {_DISC.format(c='t.coupon_match_disc')} AS coupon_match_discount_amount
  FROM transaction_data t
),
g AS (
  SELECT *, CAST(retail_discount_amount + coupon_discount_amount + coupon_match_discount_amount AS DECIMAL(14,2))
           AS total_discount_amount
  FROM d
),
h AS (SELECT *, CAST(coalesce(sales_value, 0) + total_discount_amount AS DECIMAL(15,2)) AS estimated_gross_shelf_value FROM g)
SELECT h.household_key, h.basket_id, h.day, h.week_no, h.product_id, h.store_id, h.trans_time, h.quantity,
       h.sales_value, h.retail_disc, h.coupon_disc, h.coupon_match_disc,
       h.retail_discount_amount, h.coupon_discount_amount, h.coupon_match_discount_amount,
       h.total_discount_amount, h.estimated_gross_shelf_value,
       CASE WHEN h.estimated_gross_shelf_value = 0 THEN CAST(0 AS DECIMAL(18,4))
            ELSE {ratio_sql('h.total_discount_amount', 'h.estimated_gross_shelf_value', 4, 2, 2)} END
         AS discount_pressure_pct,
       r.department,
       CAST(coalesce(r.estimated_margin_rate, {DEFAULT_RATE}) AS DECIMAL(5,4)) AS estimated_margin_rate,
       CAST({round_sql('coalesce(h.sales_value, 0) * CAST(coalesce(r.estimated_margin_rate, ' + str(DEFAULT_RATE) + ') AS DECIMAL(5,4))', 2, 6)} AS DECIMAL(18,2))
         AS estimated_gross_margin,
       CASE WHEN h.household_key IS NULL OR h.basket_id IS NULL OR h.product_id IS NULL OR h.store_id IS NULL
                 OR h.day IS NULL OR h.week_no IS NULL THEN 'Missing key field'
            WHEN h.quantity < 0 THEN 'Negative quantity'
            WHEN h.sales_value < 0 THEN 'Negative sales value'
            WHEN h.quantity = 0 THEN 'Zero quantity'
            WHEN h.sales_value = 0 THEN 'Zero sales value'
            ELSE 'OK' END AS row_quality_flag
FROM h LEFT JOIN rates r ON h.product_id = r.product_id
"""
