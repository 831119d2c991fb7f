"""Summary tables and headline KPIs over the sales fact.

Summaries aggregate the fact first and join dimension attributes to the
aggregated rows, so dimension joins touch one row per group, not one per
line.  Flagged lines are included everywhere; callers that want clean lines
filter the fact first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.cleaning import UNKNOWN
from shelfscope.functions.measures import KPI_NAMES, aggregate_measures, measures_sql
from shelfscope.operators.model import DIM_HOUSEHOLD_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL, HOUSEHOLD_LABELS

REVIEW = "Review discount pressure"
NORMAL = "Normal"

DEPARTMENT_MEASURES = [
    "transaction_rows",
    "basket_count",
    "household_count",
    "units_sold",
    "total_sales",
    "total_discount_amount",
    "estimated_gross_shelf_value",
    "estimated_gross_margin",
    "discount_pressure_pct",
    "estimated_margin_pct",
]
PRODUCT_MEASURES = [
    "transaction_rows",
    "basket_count",
    "units_sold",
    "total_sales",
    "total_discount_amount",
    "estimated_gross_shelf_value",
    "estimated_gross_margin",
    "discount_pressure_pct",
]
PRODUCT_ATTRIBUTES = ["department", "brand", "commodity_desc", "sub_commodity_desc", "product_size"]
WEEKLY_MEASURES = [
    "transaction_rows",
    "basket_count",
    "household_count",
    "units_sold",
    "total_sales",
    "total_discount_amount",
    "estimated_gross_margin",
    "average_basket_value",
]
CUSTOMER_MEASURES = [
    "basket_count",
    "transaction_rows",
    "units_sold",
    "total_sales",
    "total_discount_amount",
    "estimated_gross_margin",
    "average_basket_value",
]
EXECUTIVE_KPI_NAMES = [
    "total_sales",
    "units_sold",
    "basket_count",
    "average_basket_value",
    "total_discount_amount",
    "discount_pressure_pct",
    "estimated_gross_margin",
]
HOUSEHOLD_COLUMNS = ["household_key", *[name for name, _ in HOUSEHOLD_LABELS], "demographic_match_status"]


def department_of_line() -> F.Column:
    """The line's cleaned department; a line without one counts as 'UNKNOWN'."""
    return F.coalesce(F.col("department"), F.lit(UNKNOWN))


def department_performance(fact: DataFrame) -> DataFrame:
    """Ten measures per cleaned department (NULL merged into 'UNKNOWN')."""
    lines = fact.withColumn("department", department_of_line())
    return aggregate_measures(lines, DEPARTMENT_MEASURES, ["department"], null_as_zero=True)


def product_performance(
    fact: DataFrame,
    products_dim: DataFrame,
    min_sales: Decimal = Decimal("10000.00"),
    min_pressure: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Measures per sold product with its attributes and a promotion-risk flag.

    A product is flagged for review when its sales reach ``min_sales`` and
    the unrounded share of gross value given away reaches ``min_pressure``.
    The NULL product id is one row; products missing from the dimension keep
    NULL attributes.

    Lines are grouped by the complement of their product id.  It tells the
    same groups apart, but Spark can't reuse the join of lines and products
    for it, so it may split the lines of a very popular product among tasks,
    add them up there, and shuffle only the sums.
    """
    other_side = F.bitwise_not(F.col("product_id")).alias("product_id")
    per_product = aggregate_measures(fact, PRODUCT_MEASURES, [other_side], null_as_zero=True, count_apart=True)
    per_product = per_product.withColumn("product_id", F.bitwise_not("product_id"))
    attrs = products_dim.select("product_id", *PRODUCT_ATTRIBUTES)
    joined = per_product.join(attrs, "product_id", "left")
    gross, disc = F.col("estimated_gross_shelf_value"), F.col("total_discount_amount")
    review = (
        (F.col("total_sales") >= F.lit(min_sales))
        & (gross > 0)
        & (disc >= gross * F.lit(min_pressure))
    )
    flag = F.when(review, F.lit(REVIEW)).otherwise(F.lit(NORMAL))
    return joined.select("product_id", *PRODUCT_ATTRIBUTES, *PRODUCT_MEASURES, flag.alias("promotion_risk_flag"))


def weekly_sales(fact: DataFrame) -> DataFrame:
    """Eight measures per retail week; the NULL week is one row."""
    return aggregate_measures(fact, WEEKLY_MEASURES, ["week_no"], null_as_zero=True)


def value_band(total_sales: F.Column, high: Decimal, medium: Decimal) -> F.Column:
    return (
        F.when(total_sales >= F.lit(high), F.lit("High value"))
        .when(total_sales >= F.lit(medium), F.lit("Medium value"))
        .otherwise(F.lit("Low value"))
    )


def customer_summary(
    fact: DataFrame,
    households_dim: DataFrame,
    high: Decimal = Decimal("5000.00"),
    medium: Decimal = Decimal("1000.00"),
) -> DataFrame:
    """Per shopping household: demographics, match status, measures and value band."""
    per_household = aggregate_measures(
        fact.where(F.col("household_key").isNotNull()), CUSTOMER_MEASURES, ["household_key"], null_as_zero=True
    )
    joined = per_household.join(households_dim.select(*HOUSEHOLD_COLUMNS), "household_key", "left")
    band = value_band(F.col("total_sales"), high, medium).alias("customer_value_band")
    return joined.select(*HOUSEHOLD_COLUMNS, *CUSTOMER_MEASURES, band)


def quality_overview(
    fact: DataFrame, products_dim: DataFrame, households_dim: DataFrame, stores_dim: DataFrame, calendar_dim: DataFrame
) -> DataFrame:
    """Row counts and flagged rows of the fact and the four dimensions."""
    fact_row = fact.agg(
        F.lit("raw.transaction_data").alias("object_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("row_quality_flag") != F.lit("OK")).alias("flagged_rows"),
    )
    rows = [fact_row]
    for name, dim in [
        ("analytics.vw_dim_product", products_dim),
        ("analytics.vw_dim_household", households_dim),
        ("analytics.vw_dim_store", stores_dim),
        ("analytics.vw_dim_retail_calendar", calendar_dim),
    ]:
        rows.append(
            dim.agg(
                F.lit(name).alias("object_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(0).cast(T.LongType()).alias("flagged_rows"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def kpi_baseline(fact: DataFrame) -> DataFrame:
    """The twenty headline KPIs over the whole fact, in one row."""
    return aggregate_measures(fact, KPI_NAMES)


def executive_kpis(fact: DataFrame) -> DataFrame:
    """The executive summary row: seven of the headline KPIs."""
    return aggregate_measures(fact, EXECUTIVE_KPI_NAMES)


# Top-k previews of the summaries.

def top_departments(departments: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` departments with the highest sales; ties by department."""
    cols = [
        "department",
        "transaction_rows",
        "basket_count",
        "total_sales",
        "total_discount_amount",
        "discount_pressure_pct",
        "estimated_gross_margin",
        "estimated_margin_pct",
    ]
    return departments.orderBy(F.col("total_sales").desc_nulls_first(), F.col("department").asc_nulls_last()).limit(n).select(*cols)


def first_weeks(weeks: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` earliest weeks, the NULL week last."""
    cols = ["week_no", "basket_count", "total_sales", "total_discount_amount", "estimated_gross_margin", "average_basket_value"]
    return weeks.orderBy(F.col("week_no").asc_nulls_last()).limit(n).select(*cols)


def top_products(products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the highest sales; ties by id, NULL id last."""
    cols = [
        "product_id",
        "department",
        "commodity_desc",
        "total_sales",
        "total_discount_amount",
        "discount_pressure_pct",
        "estimated_gross_margin",
        "promotion_risk_flag",
    ]
    return products.orderBy(F.col("total_sales").desc_nulls_first(), F.col("product_id").asc_nulls_last()).limit(n).select(*cols)


def top_households(customers: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` households with the highest sales; ties by household key."""
    cols = [
        "household_key",
        "age_group",
        "homeowner_desc",
        "basket_count",
        "total_sales",
        "average_basket_value",
        "customer_value_band",
        "demographic_match_status",
    ]
    return customers.orderBy(F.col("total_sales").desc_nulls_first(), F.col("household_key").asc_nulls_last()).limit(n).select(*cols)


# DuckDB oracles over the raw tables.

def _fact_cte() -> str:
    return f"WITH fact AS ({FACT_SALES_SQL})"


DEPARTMENT_PERFORMANCE_SQL = f"""
{_fact_cte()}
SELECT coalesce(department, 'UNKNOWN') AS department,
       {measures_sql(DEPARTMENT_MEASURES, null_as_zero=True)}
FROM fact GROUP BY 1
"""

PRODUCT_PERFORMANCE_SQL = f"""
{_fact_cte()}, dp AS ({DIM_PRODUCT_SQL}),
agg AS (SELECT product_id, {measures_sql(PRODUCT_MEASURES, null_as_zero=True)} FROM fact GROUP BY product_id)
SELECT agg.product_id, dp.department, dp.brand, dp.commodity_desc, dp.sub_commodity_desc, dp.product_size,
       {', '.join('agg.' + m for m in PRODUCT_MEASURES)},
       CASE WHEN agg.total_sales >= 10000 AND agg.estimated_gross_shelf_value > 0
                 AND agg.total_discount_amount >= agg.estimated_gross_shelf_value * 0.25
            THEN '{REVIEW}' ELSE '{NORMAL}' END AS promotion_risk_flag
FROM agg LEFT JOIN dp ON agg.product_id = dp.product_id
"""

WEEKLY_SALES_SQL = f"""
{_fact_cte()}
SELECT week_no, {measures_sql(WEEKLY_MEASURES, null_as_zero=True)}
FROM fact GROUP BY week_no
"""

CUSTOMER_SUMMARY_SQL = f"""
{_fact_cte()}, hh AS ({DIM_HOUSEHOLD_SQL}),
agg AS (SELECT household_key, {measures_sql(CUSTOMER_MEASURES, null_as_zero=True)}
        FROM fact WHERE household_key IS NOT NULL GROUP BY household_key)
SELECT {', '.join('hh.' + c if c != 'household_key' else 'agg.household_key' for c in HOUSEHOLD_COLUMNS)},
       {', '.join('agg.' + m for m in CUSTOMER_MEASURES)},
       CASE WHEN agg.total_sales >= 5000 THEN 'High value' WHEN agg.total_sales >= 1000 THEN 'Medium value'
            ELSE 'Low value' END AS customer_value_band
FROM agg LEFT JOIN hh ON agg.household_key = hh.household_key
"""

KPI_BASELINE_SQL = f"""
{_fact_cte()}
SELECT {measures_sql(KPI_NAMES)} FROM fact
"""

EXECUTIVE_KPIS_SQL = f"""
{_fact_cte()}
SELECT {measures_sql(EXECUTIVE_KPI_NAMES)} FROM fact
"""

TOP_DEPARTMENTS_SQL = f"""
SELECT department, transaction_rows, basket_count, total_sales, total_discount_amount, discount_pressure_pct,
       estimated_gross_margin, estimated_margin_pct
FROM ({DEPARTMENT_PERFORMANCE_SQL}) ORDER BY total_sales DESC NULLS FIRST, department ASC LIMIT 15
"""

FIRST_WEEKS_SQL = f"""
SELECT week_no, basket_count, total_sales, total_discount_amount, estimated_gross_margin, average_basket_value
FROM ({WEEKLY_SALES_SQL}) ORDER BY week_no ASC NULLS LAST LIMIT 15
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, department, commodity_desc, total_sales, total_discount_amount, discount_pressure_pct,
       estimated_gross_margin, promotion_risk_flag
FROM ({PRODUCT_PERFORMANCE_SQL}) ORDER BY total_sales DESC NULLS FIRST, product_id ASC NULLS LAST LIMIT 15
"""

TOP_HOUSEHOLDS_SQL = f"""
SELECT household_key, age_group, homeowner_desc, basket_count, total_sales, average_basket_value,
       customer_value_band, demographic_match_status
FROM ({CUSTOMER_SUMMARY_SQL}) ORDER BY total_sales DESC NULLS FIRST, household_key ASC LIMIT 15
"""
