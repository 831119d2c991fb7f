"""When stores traded: growth over comparable weeks, and weeks without a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql
from shelfscope.operators.model import calendar_columns

MONEY = T.DecimalType(22, 2)


def store_weeks(transactions: DataFrame) -> DataFrame:
    """Sales of each store in each week that it traded; every line counts, returns too, and NULL sales as 0."""
    known = transactions.where("store_id IS NOT NULL AND week_no IS NOT NULL")
    sales = F.sum(F.coalesce("sales_value", F.lit(0))).cast(MONEY)
    return known.groupBy("store_id", "week_no").agg(sales.alias("sales"))


def like_for_like_sales(transactions: DataFrame) -> DataFrame:
    """Each store's second retail year against its first, over the weeks of the year that it traded in both.

    Openings, closures and a year that isn't over yet would otherwise pass
    for growth.  What the store sold in its other weeks is reported beside.
    """
    *_, year, week = calendar_columns(F.lit(None).cast("int"), F.col("week_no"))
    weeks = store_weeks(transactions).select("store_id", year, week, "sales").where("retail_year IN (1, 2)")
    paired = weeks.groupBy("store_id", "retail_week_in_year").agg(
        F.sum(F.when(F.col("retail_year") == 1, F.col("sales"))).alias("first"),
        F.sum(F.when(F.col("retail_year") == 2, F.col("sales"))).alias("second"),
    )
    both = F.col("first").isNotNull() & F.col("second").isNotNull()
    zero = F.lit(0).cast(MONEY)
    rest = F.coalesce("first", zero) + F.coalesce("second", zero)
    found = paired.groupBy("store_id").agg(
        F.count_if(both).alias("comparable_weeks"),
        *[
            F.sum(F.when(counted, value).otherwise(zero)).cast(MONEY).alias(name)
            for name, counted, value in [
                ("year_1_sales", both, F.col("first")), ("year_2_sales", both, F.col("second")), ("other_sales", ~both, rest)
            ]
        ],
    )
    growth = ratio(F.col("year_2_sales") - F.col("year_1_sales"), "year_1_sales", 4, 2, 2)
    return found.withColumn("growth_pct", F.when(F.col("year_1_sales") > 0, growth))


def store_trading_gaps(transactions: DataFrame) -> DataFrame:
    """Runs of weeks without a line between two weeks in which a store traded: a lost delivery, or a closure.

    `usual_weekly_sales` says what such a week would have brought.
    """
    of_store = Window.partitionBy("store_id")
    weeks = store_weeks(transactions).select(
        "store_id",
        "week_no",
        F.lead("week_no").over(of_store.orderBy("week_no")).alias("next_week"),
        ratio(F.sum("sales").over(of_store), F.count("*").over(of_store), 2).cast(MONEY).alias("usual_weekly_sales"),
    )
    return weeks.where("next_week > week_no + 1").select(
        "store_id",
        (F.col("week_no") + 1).alias("first_missing_week"),
        (F.col("next_week") - 1).alias("last_missing_week"),
        (F.col("next_week") - F.col("week_no") - 1).cast("bigint").alias("missing_weeks"),
        "usual_weekly_sales",
    )


LIKE_FOR_LIKE_SALES_SQL = f"""
WITH lines AS (
    SELECT store_id, CASE WHEN week_no <= 52 THEN 1 ELSE (week_no + 51) // 52 END AS y, (week_no - 1) % 52 + 1 AS w,
           coalesce(sales_value, 0) AS s
    FROM transaction_data WHERE store_id IS NOT NULL AND week_no IS NOT NULL),
two AS (SELECT * FROM lines WHERE y <= 2),
same AS (SELECT DISTINCT a.store_id, a.w FROM two a JOIN two b ON a.store_id = b.store_id AND a.w = b.w AND a.y = 1 AND b.y = 2),
marked AS (SELECT two.*, same.w AS cw FROM two LEFT JOIN same ON two.store_id = same.store_id AND two.w = same.w),
sums AS (
    SELECT store_id, count(DISTINCT cw) AS comparable_weeks,
           CAST(coalesce(sum(s) FILTER (cw IS NOT NULL AND y = 1), 0) AS DECIMAL(22,2)) AS year_1_sales,
           CAST(coalesce(sum(s) FILTER (cw IS NOT NULL AND y = 2), 0) AS DECIMAL(22,2)) AS year_2_sales,
           CAST(coalesce(sum(s) FILTER (cw IS NULL), 0) AS DECIMAL(22,2)) AS other_sales
    FROM marked GROUP BY store_id)
SELECT *, CASE WHEN year_1_sales > 0 THEN {ratio_sql('year_2_sales - year_1_sales', 'year_1_sales', 4, 2, 2)} END AS growth_pct FROM sums
"""

STORE_TRADING_GAPS_SQL = f"""
WITH lines AS (SELECT store_id, week_no, coalesce(sales_value, 0) AS s FROM transaction_data WHERE store_id IS NOT NULL AND week_no IS NOT NULL),
spans AS (SELECT store_id, min(week_no) AS a, max(week_no) AS b, count(DISTINCT week_no) AS n, sum(s) AS s FROM lines GROUP BY 1),
missing AS (
    SELECT store_id, unnest(range(a::BIGINT, b::BIGINT)) AS week_no FROM spans
    EXCEPT SELECT store_id, week_no FROM lines),
runs AS (SELECT store_id, week_no, week_no - row_number() OVER (PARTITION BY store_id ORDER BY week_no) AS run FROM missing)
SELECT store_id, CAST(min(week_no) AS INTEGER) AS first_missing_week, CAST(max(week_no) AS INTEGER) AS last_missing_week,
       count(*) AS missing_weeks, CAST({ratio_sql('any_value(s)', 'any_value(n)', 2)} AS DECIMAL(22,2)) AS usual_weekly_sales
FROM runs JOIN spans USING (store_id) GROUP BY store_id, run
"""
