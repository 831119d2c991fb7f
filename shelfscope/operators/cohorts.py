"""Households followed from their first visit on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql
from shelfscope.sources.tables import materialize

PERIOD_DAYS = 28


def household_retention(transactions: DataFrame) -> DataFrame:
    """How many households of each cohort still shop in each later period, and what they spend.

    Periods are 28 retail days; a household's cohort is the period of its first visit.  Every cohort has a
    row for each period from its own on in which anybody shopped.  Lines without a household or a day are
    no visits.
    """
    period = (F.floor((F.col("day") - 1) / PERIOD_DAYS) + 1).cast("int")
    visits = (
        transactions.where("household_key IS NOT NULL AND day IS NOT NULL")
        .groupBy("household_key", period.alias("period"))
        .agg(F.sum(F.coalesce("sales_value", F.lit(0).cast(T.DecimalType(12, 2)))).alias("sales"))
        .withColumn("cohort_period", F.min("period").over(Window.partitionBy("household_key")))
    )
    cells = visits.groupBy("cohort_period", "period").agg(F.count("*").alias("active_households"), F.sum("sales").alias("sales"))
    cells = materialize(cells)
    cohorts = cells.where("period = cohort_period").select("cohort_period", F.col("active_households").alias("cohort_households"))
    # Both sides have one row per period, of which there are a dozen a year.
    grid = cohorts.join(cells.select("period").distinct(), F.col("period") >= F.col("cohort_period"))
    active = F.coalesce("active_households", F.lit(0))
    return grid.join(cells, ["cohort_period", "period"], "left").select(
        "cohort_period",
        "period",
        "cohort_households",
        active.alias("active_households"),
        ratio(active, "cohort_households", 4).alias("retention_rate"),
        F.coalesce("sales", F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_sales"),
    )


HOUSEHOLD_RETENTION_SQL = f"""
WITH visits AS (
    SELECT household_key, CAST(floor((day - 1) / 28.0) AS INT) + 1 AS period, coalesce(sales_value, 0) AS sales
    FROM transaction_data WHERE household_key IS NOT NULL AND day IS NOT NULL),
firsts AS (SELECT household_key, min(period) AS cohort_period FROM visits GROUP BY 1),
sizes AS (SELECT cohort_period, count(*) AS cohort_households FROM firsts GROUP BY 1),
cells AS (
    SELECT cohort_period, period, count(DISTINCT household_key) AS active, sum(sales) AS sales
    FROM visits JOIN firsts USING (household_key) GROUP BY 1, 2)
SELECT s.cohort_period, p.period, s.cohort_households, coalesce(c.active, 0) AS active_households,
       {ratio_sql('coalesce(c.active, 0)', 's.cohort_households', 4, 0, 0)} AS retention_rate,
       CAST(coalesce(c.sales, 0) AS DECIMAL(22,2)) AS total_sales
FROM sizes s JOIN (SELECT DISTINCT period FROM visits) p ON p.period >= s.cohort_period
LEFT JOIN cells c ON c.cohort_period = s.cohort_period AND c.period = p.period
"""
