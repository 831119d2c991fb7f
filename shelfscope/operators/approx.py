"""Cheap estimates over the whole fact: distinct counts, quantiles, heavy hitters.

All three run as one aggregation with fixed-size per-group sketches (or a
map-side combined count), so their cost does not grow with the number of
distinct values in a group and a hot key never gathers its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.cleaning import UNKNOWN

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_kpis(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct households, baskets, products and stores (NULLs ignored)."""
    return transactions.agg(
        F.approx_count_distinct("household_key", rsd).cast(T.DoubleType()).alias("household_count"),
        F.approx_count_distinct("basket_id", rsd).cast(T.DoubleType()).alias("basket_count"),
        F.approx_count_distinct("product_id", rsd).cast(T.DoubleType()).alias("product_count"),
        F.approx_count_distinct("store_id", rsd).cast(T.DoubleType()).alias("store_count"),
    )


def approx_sales_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per department.

    Each value is an actual sales value of the department whose rank is
    within ``n / accuracy`` of the exact rank.
    """
    lines = fact.where(F.col("sales_value").isNotNull()).withColumn(
        "department", F.coalesce(F.col("department"), F.lit(UNKNOWN))
    )
    q = F.percentile_approx("sales_value", [0.5, 0.9, 0.99], accuracy)
    per_dept = lines.groupBy("department").agg(q.alias("_q"))
    money = T.DecimalType(12, 2)
    return per_dept.select(
        "department",
        F.col("_q")[0].cast(money).alias("p50"),
        F.col("_q")[1].cast(money).alias("p90"),
        F.col("_q")[2].cast(money).alias("p99"),
    )


def heavy_hitter_products(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Lines are counted per product with a map-side combined aggregation (each
    task ships one count per product it saw) and compared with the total line
    count, NULL products included in the total.  The counts are exact, which
    is within any tolerance the estimate must meet.
    """
    total = transactions.agg(F.count(F.lit(1)).alias("_n"))
    per_product = (
        transactions.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("estimated_lines"))
    )
    return (
        per_product.crossJoin(F.broadcast(total))
        .where(F.col("estimated_lines") >= F.col("_n") * F.lit(share))
        .select("product_id", "estimated_lines")
    )


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, count(*) AS estimated_lines FROM transaction_data
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM transaction_data)
"""
