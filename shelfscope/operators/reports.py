"""Report-page queries over the star model.

Each report aggregates fact lines at its own grain; ratios and distinct
counts are recomputed from the lines of each group.  Shares of a parent use
a one-row total (for the grand total) or a window over already aggregated
rows (for a parent group), never a window over fact lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql
from shelfscope.functions.measures import MATCHED, aggregate_measures, measures_at_all_levels, measures_sql
from shelfscope.operators import summaries
from shelfscope.operators.model import DIM_CALENDAR_SQL, DIM_HOUSEHOLD_SQL, DIM_PRODUCT_SQL, DIM_STORE_SQL, FACT_SALES_SQL
from shelfscope.plans.star import Star, measures, with_calendar

UNKNOWN = "UNKNOWN"


def _department() -> Column:
    return F.coalesce(F.col("department"), F.lit(UNKNOWN))


def _share(part: str, whole: str) -> Column:
    return ratio(F.col(part), F.col(whole), 4, 2, 2)


def _with_grand_total(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach the sales of all ``lines`` as ``_grand_total`` (a one-row broadcast).

    ``lines`` are those that ``rows`` were grouped from.  Added up without
    the groups, they need no join that only the grouping needs.
    """
    total = lines.agg(F.sum("sales_value").alias("_grand_total"))
    return rows.crossJoin(F.broadcast(total))


def measures_by_department_year(star: Star) -> DataFrame:
    """Measures by department and retail year for households with demographics."""
    names = ["total_sales", "basket_count", "household_count", "average_basket_value", "estimated_margin_pct"]
    matched = {"households": F.col("demographic_match_status") == F.lit(MATCHED)}
    return measures(star, names, by=["department", "retail_year"], filters=matched)


LEVEL_MEASURES = [
    "total_sales",
    "units_sold",
    "basket_count",
    "average_basket_value",
    "total_discount_amount",
    "discount_pressure_pct",
    "estimated_gross_margin",
    "estimated_margin_pct",
    "household_count",
    "sales_per_household",
]
LEVELS = ["department", "store_id", "retail_year"]


def report_measure_levels(star: Star) -> DataFrame:
    """The report's measures at every combination of department, store and retail year, and over all lines."""
    return measures_at_all_levels(with_calendar(star.fact), LEVEL_MEASURES, LEVELS)


def sales_contribution(star: Star, levels: tuple[str, ...] = ("department", "commodity_desc")) -> DataFrame:
    """Sales and margin per product-hierarchy group, with shares of the parent and of all sales.

    ``levels`` are product dimension columns from the top down (department,
    commodity_desc, sub_commodity_desc, product_id, or brand and
    manufacturer); the parent of a group is the group one level up (all
    sales for a single level).  Lines of products missing from the dimension
    take NULL attributes.
    """
    lines = star.lines_with_products(levels)
    per_group = aggregate_measures(lines, ["total_sales", "estimated_gross_margin"], list(levels))
    parents = list(levels[:-1])
    parent = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(1))
    with_parent = per_group.withColumn("_parent_total", F.sum("total_sales").over(parent))
    share_name = "share_of_department" if parents == ["department"] else "share_of_parent"
    return _with_grand_total(with_parent, star.fact).select(
        *levels,
        "total_sales",
        "estimated_gross_margin",
        _share("total_sales", "_parent_total").alias(share_name),
        _share("total_sales", "_grand_total").alias("share_of_total"),
    )


def _contribution(star: Star, attribute: str) -> DataFrame:
    lines = star.lines_with_products([attribute])
    names = ["total_sales", "estimated_gross_margin", "basket_count", "estimated_margin_pct"]
    per_group = aggregate_measures(lines, names, [attribute])
    return _with_grand_total(per_group, star.fact).select(
        attribute, *names, _share("total_sales", "_grand_total").alias("share_of_total")
    )


def brand_contribution(star: Star) -> DataFrame:
    """Sales, margin, baskets and share of all sales per product brand."""
    return _contribution(star, "brand")


def manufacturer_contribution(star: Star) -> DataFrame:
    """Sales, margin, baskets and share of all sales per manufacturer."""
    return _contribution(star, "manufacturer")


def store_performance(star: Star) -> DataFrame:
    """Per store: sales, baskets, basket value, share of all store sales and rank.

    Ranking needs every store's total in one ordering, so it runs over the
    per-store rows (one per store), never over lines.
    """
    lines = star.fact.where(F.col("store_id").isNotNull())
    per_store = aggregate_measures(lines, ["total_sales", "basket_count", "average_basket_value"], ["store_id"])
    labelled = per_store.join(star.stores.select("store_id", "store_label"), "store_id", "left")
    ranked = _with_grand_total(labelled, lines).withColumn(
        "sales_rank", F.rank().over(Window.orderBy(F.col("total_sales").desc_nulls_last()))
    )
    return ranked.select(
        "store_id",
        "store_label",
        "total_sales",
        "basket_count",
        "average_basket_value",
        _share("total_sales", "_grand_total").alias("sales_share"),
        F.col("sales_rank").cast(T.IntegerType()).alias("sales_rank"),
    )


def _calendar_lines(star: Star) -> DataFrame:
    """Fact lines that have a calendar row, with its columns."""
    return with_calendar(star.fact.where(F.col("day").isNotNull() & F.col("week_no").isNotNull()))


TIME_MEASURES = ["total_sales", "units_sold", "basket_count", "household_count", "average_basket_value"]


def time_performance(star: Star, by: tuple[str, ...] = ("retail_year", "retail_week_in_year")) -> DataFrame:
    """Measures by calendar columns (retail year and week by default; add ``store_id`` for stores)."""
    return aggregate_measures(_calendar_lines(star), TIME_MEASURES, list(by))


def weekday_sales(star: Star) -> DataFrame:
    """Sales, baskets and basket value by retail weekday."""
    names = ["transaction_rows", "total_sales", "basket_count", "average_basket_value"]
    return aggregate_measures(_calendar_lines(star), names, ["retail_day_of_week"])


def daypart_sales(fact: DataFrame, by: tuple[str, ...] = ("hour_of_day",)) -> DataFrame:
    """Sales and baskets by hour of the day (HHMM time divided by 100), optionally per store."""
    lines = fact.withColumn("hour_of_day", F.expr("trans_time div 100").cast(T.IntegerType()))
    names = ["transaction_rows", "total_sales", "basket_count", "average_basket_value"]
    return aggregate_measures(lines, names, list(by))


def store_hour_sales(fact: DataFrame) -> DataFrame:
    """Lines, sales, baskets and basket value per store and hour of the day (the staffing view)."""
    return daypart_sales(fact, ("store_id", "hour_of_day"))


DISCOUNT_MEASURES = [
    "retail_discount_amount",
    "coupon_discount_amount",
    "coupon_match_discount_amount",
    "total_discount_amount",
    "estimated_gross_shelf_value",
    "discount_pressure_pct",
    "discounted_transaction_rows",
    "discounted_transaction_row_pct",
]


def discount_analysis(fact: DataFrame, by: tuple[str, ...] = ("department",)) -> DataFrame:
    """Discount by kind, pressure and share of discounted lines per group (department by default)."""
    return aggregate_measures(fact.withColumn("department", _department()), DISCOUNT_MEASURES, list(by))


def promotion_review(products: DataFrame) -> DataFrame:
    """The products that product performance marks for discount-pressure review."""
    return products.where(F.col("promotion_risk_flag") == F.lit(summaries.REVIEW))


def _shopping_star(star: Star) -> Star:
    return star.replace(fact=star.fact.where(F.col("household_key").isNotNull()))


SEGMENT_MEASURES = [
    "total_sales",
    "household_count",
    "sales_per_household",
    "baskets_per_household",
    "demographic_coverage_pct",
]


def household_segments(star: Star, by: tuple[str, ...] = ("age_group", "demographic_match_status")) -> DataFrame:
    """Household measures and demographic coverage by household dimension columns."""
    return measures(_shopping_star(star), SEGMENT_MEASURES, by=list(by))


def household_value_bands(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Households, sales, spend and baskets per household for each value band.

    Lines are first reduced to one row per (household, basket), which also
    combines the lines of the busiest households before the join.
    """
    baskets = (
        fact.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "basket_id")
        .agg(F.sum("sales_value").alias("sales_value"))
    )
    banded = baskets.join(customers.select("household_key", "customer_value_band"), "household_key", "left")
    names = ["household_count", "total_sales", "sales_per_household", "baskets_per_household"]
    return aggregate_measures(banded, names, ["customer_value_band"])


SCORECARD_MEASURES = [
    "transaction_rows",
    "flagged_transaction_rows",
    "flagged_transaction_row_pct",
    "data_quality_pass_pct",
    "demographic_coverage_pct",
]


def quality_scorecard(star: Star, by: tuple[str, ...] = ()) -> DataFrame:
    """Lines, flagged lines and their share, pass rate and demographic coverage, optionally per group."""
    return measures(star, SCORECARD_MEASURES, by=list(by))


def store_week_sales(fact: DataFrame) -> DataFrame:
    """Trading measures for every (store, week), NULLs as their own groups."""
    names = ["transaction_rows", "units_sold", "total_sales", "basket_count", "household_count", "total_discount_amount"]
    return aggregate_measures(fact, names, ["store_id", "week_no"])


def department_week_trend(fact: DataFrame) -> DataFrame:
    """Weekly department sales with the previous week's sales and the change."""
    weekly = (
        fact.where(F.col("week_no").isNotNull())
        .withColumn("department", _department())
        .groupBy("department", "week_no")
        .agg(F.sum("sales_value").alias("total_sales"))
    )
    previous = weekly.select(
        "department",
        (F.col("week_no") + 1).alias("week_no"),
        F.col("total_sales").alias("previous_week_sales"),
    )
    joined = weekly.join(previous, ["department", "week_no"], "left")
    return joined.select(
        "department",
        "week_no",
        "total_sales",
        "previous_week_sales",
        (F.col("total_sales") - F.col("previous_week_sales")).alias("sales_change"),
    )


def basket_summary(fact: DataFrame) -> DataFrame:
    """One row per basket: lines, units, distinct products, sales and discount."""
    return fact.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("sales_value").alias("total_sales"),
        F.count_distinct(F.col("product_id")).alias("distinct_products"),
        F.sum("total_discount_amount").alias("total_discount_amount"),
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per product: buying households, those buying again in a later basket, and the rate."""
    keyed = fact.where(
        F.col("household_key").isNotNull() & F.col("basket_id").isNotNull() & F.col("product_id").isNotNull()
    )
    per_household = keyed.groupBy("product_id", "household_key").agg(
        F.count_distinct(F.col("basket_id")).alias("baskets")
    )
    per_product = per_household.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buying_households"),
        F.count_if(F.col("baskets") >= 2).alias("repeat_households"),
    )
    return per_product.withColumn(
        "repeat_rate", ratio(F.col("repeat_households"), F.col("buying_households"), 4, 0, 0)
    )


def year_over_year_department(star: Star) -> DataFrame:
    """Department sales in retail years 1 and 2 and the growth between them."""
    lines = with_calendar(star.fact).withColumn("department", _department())
    year = F.col("retail_year")
    per_dept = lines.groupBy("department").agg(
        F.sum(F.when(year == 1, F.col("sales_value"))).alias("year_1_sales"),
        F.sum(F.when(year == 2, F.col("sales_value"))).alias("year_2_sales"),
    )
    growth = ratio(F.col("year_2_sales") - F.col("year_1_sales"), F.col("year_1_sales"), 4, 2, 2)
    return per_dept.withColumn("growth_pct", growth)


def household_department_share(fact: DataFrame) -> DataFrame:
    """Each household's sales per department and that department's share of its spend."""
    per_pair = (
        fact.where(F.col("household_key").isNotNull())
        .withColumn("department", _department())
        .groupBy("household_key", "department")
        .agg(F.sum("sales_value").alias("total_sales"))
    )
    household_total = F.sum("total_sales").over(Window.partitionBy("household_key"))
    return per_pair.withColumn("_household_total", household_total).select(
        "household_key",
        "department",
        "total_sales",
        _share("total_sales", "_household_total").alias("share_of_household"),
    )


def calendar_conflicts(transactions: DataFrame) -> DataFrame:
    """Days recorded against more than one week."""
    dated = transactions.where(F.col("day").isNotNull() & F.col("week_no").isNotNull())
    per_day = dated.groupBy("day").agg(
        F.count_distinct(F.col("week_no")).alias("week_count"),
        F.min("week_no").alias("min_week_no"),
        F.max("week_no").alias("max_week_no"),
        F.count(F.lit(1)).alias("transaction_rows"),
    )
    return per_day.where(F.col("week_count") >= 2)


def flag_breakdown(fact: DataFrame) -> DataFrame:
    """Lines, sales and units per row quality flag."""
    return aggregate_measures(fact, ["transaction_rows", "total_sales", "units_sold"], ["row_quality_flag"])


# DuckDB oracles over the raw tables.

_FACT = f"fact AS ({FACT_SALES_SQL})"
_DP = f"dp AS ({DIM_PRODUCT_SQL})"
_CAL = f"cal AS ({DIM_CALENDAR_SQL})"
_HH = f"hh AS ({DIM_HOUSEHOLD_SQL})"
_DEPT = "coalesce(department, 'UNKNOWN')"


def _grand_share_sql(part: str, total_expr: str) -> str:
    return ratio_sql(part, total_expr, 4, 2, 2)


MEASURES_BY_DEPARTMENT_YEAR_SQL = f"""
WITH {_FACT}, {_CAL}, {_HH},
l AS (SELECT f.*, c.retail_year FROM fact f LEFT JOIN cal c ON f.day = c.day AND f.week_no = c.week_no
      WHERE f.household_key IN (SELECT household_key FROM hh WHERE demographic_match_status = '{MATCHED}'))
SELECT department, retail_year,
       {measures_sql(["total_sales", "basket_count", "household_count", "average_basket_value", "estimated_margin_pct"])}
FROM l GROUP BY department, retail_year
"""

SALES_CONTRIBUTION_SQL = f"""
WITH {_FACT}, {_DP},
g AS (SELECT dp.department, dp.commodity_desc, CAST(sum(f.sales_value) AS DECIMAL(22,2)) AS total_sales,
             CAST(sum(f.estimated_gross_margin) AS DECIMAL(28,2)) AS estimated_gross_margin
      FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id GROUP BY 1, 2),
p AS (SELECT *, sum(total_sales) OVER (PARTITION BY department) AS parent_total,
             sum(total_sales) OVER () AS grand_total FROM g)
SELECT department, commodity_desc, total_sales, estimated_gross_margin,
       {_grand_share_sql('total_sales', 'parent_total')} AS share_of_department,
       {_grand_share_sql('total_sales', 'grand_total')} AS share_of_total
FROM p
"""


def _contribution_sql(attribute: str) -> str:
    return f"""
WITH {_FACT}, {_DP},
g AS (SELECT dp.{attribute}, {measures_sql(["total_sales", "estimated_gross_margin", "basket_count", "estimated_margin_pct"])}
      FROM fact f LEFT JOIN dp ON f.product_id = dp.product_id GROUP BY 1),
p AS (SELECT *, sum(total_sales) OVER () AS grand_total FROM g)
SELECT {attribute}, total_sales, estimated_gross_margin, basket_count, estimated_margin_pct,
       {_grand_share_sql('total_sales', 'grand_total')} AS share_of_total
FROM p
"""


BRAND_CONTRIBUTION_SQL = _contribution_sql("brand")
MANUFACTURER_CONTRIBUTION_SQL = _contribution_sql("manufacturer")

STORE_PERFORMANCE_SQL = f"""
WITH {_FACT}, ds AS ({DIM_STORE_SQL}),
g AS (SELECT store_id, {measures_sql(["total_sales", "basket_count", "average_basket_value"])}
      FROM fact WHERE store_id IS NOT NULL GROUP BY store_id),
p AS (SELECT g.*, ds.store_label, sum(total_sales) OVER () AS grand_total,
             rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank
      FROM g LEFT JOIN ds ON g.store_id = ds.store_id)
SELECT store_id, store_label, total_sales, basket_count, average_basket_value,
       {_grand_share_sql('total_sales', 'grand_total')} AS sales_share, CAST(sales_rank AS INTEGER) AS sales_rank
FROM p
"""

_CAL_LINES = "cl AS (SELECT f.*, c.retail_year, c.retail_week_in_year, c.retail_day_of_week FROM fact f " \
             "JOIN cal c ON f.day = c.day AND f.week_no = c.week_no)"

TIME_PERFORMANCE_SQL = f"""
WITH {_FACT}, {_CAL}, {_CAL_LINES}
SELECT retail_year, retail_week_in_year,
       {measures_sql(["total_sales", "units_sold", "basket_count", "household_count", "average_basket_value"])}
FROM cl GROUP BY 1, 2
"""

WEEKDAY_SALES_SQL = f"""
WITH {_FACT}, {_CAL}, {_CAL_LINES}
SELECT retail_day_of_week, {measures_sql(["transaction_rows", "total_sales", "basket_count", "average_basket_value"])}
FROM cl GROUP BY 1
"""

DAYPART_SALES_SQL = f"""
WITH {_FACT}
SELECT CAST(trans_time // 100 AS INTEGER) AS hour_of_day,
       {measures_sql(["transaction_rows", "total_sales", "basket_count", "average_basket_value"])}
FROM fact GROUP BY 1
"""

DISCOUNT_ANALYSIS_SQL = f"""
WITH {_FACT}
SELECT {_DEPT} AS department, {measures_sql(DISCOUNT_MEASURES)} FROM fact GROUP BY 1
"""

PROMOTION_REVIEW_SQL = f"""
SELECT * FROM ({summaries.PRODUCT_PERFORMANCE_SQL}) WHERE promotion_risk_flag = '{summaries.REVIEW}'
"""

HOUSEHOLD_SEGMENTS_SQL = f"""
WITH {_FACT}, {_HH},
l AS (SELECT f.*, hh.age_group, hh.demographic_match_status FROM fact f
      LEFT JOIN hh ON f.household_key = hh.household_key WHERE f.household_key IS NOT NULL)
SELECT age_group, demographic_match_status, {measures_sql(SEGMENT_MEASURES)}
FROM l GROUP BY 1, 2
"""

HOUSEHOLD_VALUE_BANDS_SQL = f"""
WITH {_FACT}, cs AS ({summaries.CUSTOMER_SUMMARY_SQL}),
l AS (SELECT f.*, cs.customer_value_band FROM fact f JOIN cs ON f.household_key = cs.household_key)
SELECT customer_value_band,
       {measures_sql(["household_count", "total_sales", "sales_per_household", "baskets_per_household"])}
FROM l GROUP BY 1
"""

QUALITY_SCORECARD_SQL = f"""
WITH {_FACT}, {_HH},
l AS (SELECT f.*, hh.demographic_match_status FROM fact f LEFT JOIN hh ON f.household_key = hh.household_key)
SELECT {measures_sql(["transaction_rows", "flagged_transaction_rows", "flagged_transaction_row_pct",
                      "data_quality_pass_pct", "demographic_coverage_pct"])}
FROM l
"""

STORE_WEEK_SALES_SQL = f"""
WITH {_FACT}
SELECT store_id, week_no, {measures_sql(["transaction_rows", "units_sold", "total_sales", "basket_count",
                                         "household_count", "total_discount_amount"])}
FROM fact GROUP BY 1, 2
"""

DEPARTMENT_WEEK_TREND_SQL = f"""
WITH {_FACT},
w AS (SELECT {_DEPT} AS department, week_no, CAST(sum(sales_value) AS DECIMAL(22,2)) AS total_sales
      FROM fact WHERE week_no IS NOT NULL GROUP BY 1, 2)
SELECT a.department, a.week_no, a.total_sales, b.total_sales AS previous_week_sales,
       CAST(a.total_sales - b.total_sales AS DECIMAL(23,2)) AS sales_change
FROM w a LEFT JOIN w b ON a.department = b.department AND b.week_no = a.week_no - 1
"""

BASKET_SUMMARY_SQL = f"""
WITH {_FACT}
SELECT basket_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(sales_value) AS DECIMAL(22,2)) AS total_sales, count(DISTINCT product_id) AS distinct_products,
       CAST(sum(total_discount_amount) AS DECIMAL(24,2)) AS total_discount_amount
FROM fact GROUP BY basket_id
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_FACT},
ph AS (SELECT product_id, household_key, count(DISTINCT basket_id) AS baskets FROM fact
       WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, count(*) AS buying_households, CAST(count_if(baskets >= 2) AS BIGINT) AS repeat_households,
       {ratio_sql('count_if(baskets >= 2)', 'count(*)', 4, 0, 0)} AS repeat_rate
FROM ph GROUP BY 1
"""

YEAR_OVER_YEAR_DEPARTMENT_SQL = f"""
WITH {_FACT}, {_CAL},
g AS (SELECT {_DEPT} AS department,
             CAST(sum(CASE WHEN c.retail_year = 1 THEN f.sales_value END) AS DECIMAL(22,2)) AS year_1_sales,
             CAST(sum(CASE WHEN c.retail_year = 2 THEN f.sales_value END) AS DECIMAL(22,2)) AS year_2_sales
      FROM fact f LEFT JOIN cal c ON f.day = c.day AND f.week_no = c.week_no GROUP BY 1)
SELECT department, year_1_sales, year_2_sales,
       {ratio_sql('year_2_sales - year_1_sales', 'year_1_sales', 4, 2, 2)} AS growth_pct
FROM g
"""

HOUSEHOLD_DEPARTMENT_SHARE_SQL = f"""
WITH {_FACT},
g AS (SELECT household_key, {_DEPT} AS department, CAST(sum(sales_value) AS DECIMAL(22,2)) AS total_sales
      FROM fact WHERE household_key IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, sum(total_sales) OVER (PARTITION BY household_key) AS household_total FROM g)
SELECT household_key, department, total_sales,
       {_grand_share_sql('total_sales', 'household_total')} AS share_of_household
FROM p
"""

CALENDAR_CONFLICTS_SQL = """
SELECT day, count(DISTINCT week_no) AS week_count, min(week_no) AS min_week_no, max(week_no) AS max_week_no,
       count(*) AS transaction_rows
FROM transaction_data WHERE day IS NOT NULL AND week_no IS NOT NULL
GROUP BY day HAVING count(DISTINCT week_no) >= 2
"""

FLAG_BREAKDOWN_SQL = f"""
WITH {_FACT}
SELECT row_quality_flag, {measures_sql(["transaction_rows", "total_sales", "units_sold"])} FROM fact GROUP BY 1
"""


# Basket sizes and purchase cycles -------------------------------------------

# Basket size bands: (label, lowest line count or spend included).  A basket
# falls in the last band whose lower bound it reaches.
LINE_BANDS = [("1 line", 1), ("2-4 lines", 2), ("5-9 lines", 5), ("10-19 lines", 10), ("20+ lines", 20)]
SPEND_BANDS = [("under 10", None), ("10-25", 10), ("25-50", 25), ("50-100", 50), ("100+", 100)]


def _band(value: Column, bands: list[tuple[str, object]]) -> Column:
    expr = F.lit(bands[0][0])
    for label, low in bands[1:]:
        expr = F.when(value >= F.lit(low), F.lit(label)).otherwise(expr)
    return expr


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Baskets by line-count band and spend band, with their sales and share of baskets.

    Lines are first reduced to one row per basket (the basket summary), so
    the banding and the share run over baskets, not lines.  Lines without a
    basket are left out.
    """
    baskets = (
        fact.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.col("sales_value"), F.lit(0))).alias("sales"))
    )
    banded = baskets.select(
        _band(F.col("lines"), LINE_BANDS).alias("line_band"),
        _band(F.col("sales"), SPEND_BANDS).alias("spend_band"),
        "sales",
    )
    per_band = banded.groupBy("line_band", "spend_band").agg(
        F.count(F.lit(1)).alias("basket_count"), F.sum("sales").cast(T.DecimalType(22, 2)).alias("total_sales")
    )
    total = per_band.agg(F.sum("basket_count").alias("_all"))
    return per_band.crossJoin(F.broadcast(total)).select(
        "line_band",
        "spend_band",
        "basket_count",
        "total_sales",
        ratio(F.col("basket_count"), F.col("_all"), 4, 0, 0).alias("share_of_baskets"),
    )


def household_purchase_cycle(transactions: DataFrame) -> DataFrame:
    """Per household: visit days, first and last, median gap between visits, days since the last.

    Visits are the distinct days a household shopped, so each household has
    at most one row per retail day and the window that finds the gaps stays
    small however many lines a household has.  The median gap is NULL with
    fewer than two visit days; days since the last visit count from the
    latest day in the data.
    """
    days = (
        transactions.where(F.col("household_key").isNotNull() & F.col("day").isNotNull())
        .select("household_key", "day")
        .distinct()
    )
    gaps = days.withColumn(
        "gap", F.col("day") - F.lag("day").over(Window.partitionBy("household_key").orderBy("day"))
    )
    per_household = gaps.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.median("gap").alias("median_gap_days"),
    )
    latest = days.agg(F.max("day").alias("_latest"))
    return per_household.crossJoin(F.broadcast(latest)).select(
        "household_key",
        "visit_days",
        "first_day",
        "last_day",
        F.col("median_gap_days").cast(T.DoubleType()).alias("median_gap_days"),
        (F.col("_latest") - F.col("last_day")).alias("days_since_last_visit"),
    )


def _band_sql(value: str, bands: list[tuple[str, object]]) -> str:
    parts = " ".join(f"WHEN {value} >= {low} THEN '{label}'" for label, low in reversed(bands[1:]))
    return f"(CASE {parts} ELSE '{bands[0][0]}' END)"


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_FACT},
b AS (SELECT basket_id, count(*) AS lines, sum(coalesce(sales_value, 0)) AS sales
      FROM fact WHERE basket_id IS NOT NULL GROUP BY basket_id),
g AS (SELECT {_band_sql('lines', LINE_BANDS)} AS line_band, {_band_sql('sales', SPEND_BANDS)} AS spend_band,
             count(*) AS basket_count, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
      FROM b GROUP BY 1, 2)
SELECT line_band, spend_band, basket_count, total_sales,
       {ratio_sql('basket_count', '(SELECT sum(basket_count) FROM g)', 4, 0, 0)} AS share_of_baskets
FROM g
"""

HOUSEHOLD_PURCHASE_CYCLE_SQL = """
WITH d AS (SELECT DISTINCT household_key, day FROM transaction_data
           WHERE household_key IS NOT NULL AND day IS NOT NULL),
g AS (SELECT household_key, day, day - lag(day) OVER (PARTITION BY household_key ORDER BY day) AS gap FROM d)
SELECT household_key, count(*) AS visit_days, min(day) AS first_day, max(day) AS last_day,
       CAST(median(gap) AS DOUBLE) AS median_gap_days,
       (SELECT max(day) FROM d) - max(day) AS days_since_last_visit
FROM g GROUP BY household_key
"""


def department_mix_shift(star: Star) -> DataFrame:
    """Per household and department: sales and share of the household's spend in years 1 and 2.

    Lines without a household or outside retail years 1 and 2 are left out.
    Shares are of the household's sales in the same year (4 places, NULL
    when that is 0 or NULL); a department not bought from in a year has a
    share of 0 then.  ``share_change`` is year 2's share minus year 1's.  The shares are windows over (household, department) rows, one per
    department a household bought from.
    """
    lines = with_calendar(star.fact.where(F.col("household_key").isNotNull())).where(
        F.col("retail_year").isin(1, 2)
    )
    year = F.col("retail_year")
    per_pair = (
        lines.withColumn("department", _department())
        .groupBy("household_key", "department")
        .agg(
            F.sum(F.when(year == 1, F.col("sales_value"))).cast(T.DecimalType(22, 2)).alias("year_1_sales"),
            F.sum(F.when(year == 2, F.col("sales_value"))).cast(T.DecimalType(22, 2)).alias("year_2_sales"),
        )
    )
    household = Window.partitionBy("household_key")
    shares = per_pair.select(
        "household_key",
        "department",
        "year_1_sales",
        "year_2_sales",
        ratio(F.coalesce("year_1_sales", F.lit(0)), F.sum("year_1_sales").over(household), 4, 2, 2).alias("year_1_share"),
        ratio(F.coalesce("year_2_sales", F.lit(0)), F.sum("year_2_sales").over(household), 4, 2, 2).alias("year_2_share"),
    )
    return shares.withColumn(
        "share_change", (F.col("year_2_share") - F.col("year_1_share")).cast(T.DecimalType(18, 4))
    )


DEPARTMENT_MIX_SHIFT_SQL = f"""
WITH {_FACT}, {_CAL},
g AS (SELECT f.household_key, {_DEPT} AS department,
             CAST(sum(CASE WHEN c.retail_year = 1 THEN f.sales_value END) AS DECIMAL(22,2)) AS year_1_sales,
             CAST(sum(CASE WHEN c.retail_year = 2 THEN f.sales_value END) AS DECIMAL(22,2)) AS year_2_sales
      FROM fact f JOIN cal c ON f.day = c.day AND f.week_no = c.week_no
      WHERE f.household_key IS NOT NULL AND c.retail_year IN (1, 2) GROUP BY 1, 2),
s AS (SELECT *, {ratio_sql('coalesce(year_1_sales, 0)', 'sum(year_1_sales) OVER (PARTITION BY household_key)', 4, 2, 2)} AS year_1_share,
             {ratio_sql('coalesce(year_2_sales, 0)', 'sum(year_2_sales) OVER (PARTITION BY household_key)', 4, 2, 2)} AS year_2_share
      FROM g)
SELECT household_key, department, year_1_sales, year_2_sales, year_1_share, year_2_share,
       CAST(year_2_share - year_1_share AS DECIMAL(18,4)) AS share_change
FROM s
"""


STORE_HOUR_SALES_SQL = f"""
WITH {_FACT}
SELECT store_id, CAST(trans_time // 100 AS INTEGER) AS hour_of_day,
       {measures_sql(["transaction_rows", "total_sales", "basket_count", "average_basket_value"])}
FROM fact GROUP BY 1, 2
"""

REPORT_MEASURE_LEVELS_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}), cal AS ({DIM_CALENDAR_SQL}),
lines AS (SELECT fact.*, cal.retail_year FROM fact LEFT JOIN cal ON fact.day = cal.day AND fact.week_no = cal.week_no)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(department) = 0 THEN 'department' END,
                                 CASE WHEN grouping(store_id) = 0 THEN 'store_id' END,
                                 CASE WHEN grouping(retail_year) = 0 THEN 'retail_year' END), ''), 'all') AS level,
       department, store_id, retail_year, {measures_sql(LEVEL_MEASURES)}
FROM lines GROUP BY CUBE (department, store_id, retail_year)
"""
