"""The assortment ranked by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.arithmetic import ratio, ratio_sql
from shelfscope.sources.tables import materialize


def product_abc_classes(transactions: DataFrame) -> DataFrame:
    """Rank, running total and class of each product by its sales.

    Products ranked before 80% of all sales are reached are class A, those before 95% class B, the rest C
    (all of them when nothing was sold on balance).  Products are sorted over many tasks: each ranks its own
    range, and the totals of the ranges before it are added.
    """
    totals = (
        transactions.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("sales_value"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_sales"))
    )
    order = [F.desc("total_sales"), F.asc("product_id")]
    ranges = materialize(totals.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        ranges.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum("total_sales").alias("_sales"))
        .select(
            "_range",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_ranked"),
            F.coalesce(F.sum("_sales").over(before), F.lit(0)).alias("_sold"),
            F.sum("_sales").over(everything).alias("_all"),
        )
    )
    within = Window.partitionBy("_range").orderBy(*order)
    running = F.sum("total_sales").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranges.join(offsets, "_range").select(
        "product_id",
        "total_sales",
        (F.col("_ranked") + F.row_number().over(within)).alias("sales_rank"),
        (F.col("_sold") + running).cast(T.DecimalType(28, 2)).alias("cumulative_sales"),
        F.col("_all").cast(T.DecimalType(28, 2)).alias("_all"),
    )
    sold_before = F.col("cumulative_sales") - F.col("total_sales")
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        "cumulative_sales",
        F.when(F.col("_all") > 0, ratio("cumulative_sales", "_all", 4, 2, 2)).alias("cumulative_share"),
        F.when(F.col("_all") <= 0, "C")
        .when(sold_before * 100 < F.col("_all") * 80, "A")
        .when(sold_before * 100 < F.col("_all") * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH totals AS (
    SELECT product_id, CAST(coalesce(sum(sales_value), 0) AS DECIMAL(22,2)) AS total_sales
    FROM transaction_data WHERE product_id IS NOT NULL GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, CAST(sum(total_sales) OVER by_sales AS DECIMAL(28,2)) AS running,
           CAST(sum(total_sales) OVER () AS DECIMAL(28,2)) AS everything
    FROM totals WINDOW by_sales AS (ORDER BY total_sales DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, total_sales, sales_rank, running AS cumulative_sales,
       CASE WHEN everything > 0 THEN {ratio_sql('running', 'everything', 4, 2, 2)} END AS cumulative_share,
       CASE WHEN everything <= 0 THEN 'C' WHEN (running - total_sales) * 100 < everything * 80 THEN 'A'
            WHEN (running - total_sales) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
