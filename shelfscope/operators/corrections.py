"""What corrected products would change in past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.rules import DEFAULT_RATE
from shelfscope.operators.model import FACT_SALES_SQL, dim_product, line_margin, rule_rates, shuffled_anew
from shelfscope.sources.deliveries import UPSERT_PRODUCT_DELIVERIES_SQL


def product_correction_review(transactions: DataFrame, products: DataFrame, corrected: DataFrame) -> DataFrame:
    """Sales and estimated margin per department now and department after the correction.

    Lines that stay where they are count too, so the sums by either
    department equal the department report before and after the merge.  Both
    departments are looked up at product grain; the lines are joined once.
    """
    sides = []
    for side, table in (("current", products), ("corrected", corrected)):
        rates = rule_rates(dim_product(table))
        sides.append(rates.select("product_id", F.col("department").alias(f"{side}_department"), F.col("estimated_margin_rate").alias(f"{side}_rate")))
    both = shuffled_anew(sides[0].join(sides[1], "product_id", "full"))
    lines = transactions.select("product_id", "sales_value").join(both, "product_id", "left")
    default = F.lit(DEFAULT_RATE).cast(T.DecimalType(5, 4))
    groups = [F.coalesce(name, F.lit("UNKNOWN")).alias(name) for name in ("current_department", "corrected_department")]
    return lines.groupBy(*groups).agg(
        F.count("*").alias("transaction_rows"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum(F.coalesce("sales_value", F.lit(0))).cast(T.DecimalType(22, 2)).alias("total_sales"),
        *[
            F.sum(line_margin(F.coalesce(f"{side}_rate", default))).cast(T.DecimalType(28, 2)).alias(f"{side}_margin")
            for side in ("current", "corrected")
        ],
    )


def _lines_sql(product_table: str) -> str:
    """Department and margin of all lines per product and amount, with the products of the named table."""
    fact = FACT_SALES_SQL.replace("FROM product", f"FROM {product_table}")
    return f"SELECT product_id, sales_value, department, estimated_gross_margin AS margin, count(*) AS n FROM ({fact}) GROUP BY ALL"


PRODUCT_CORRECTION_REVIEW_SQL = f"""
WITH merged AS ({UPSERT_PRODUCT_DELIVERIES_SQL}), a AS ({_lines_sql('product')}), b AS ({_lines_sql('merged')})
SELECT coalesce(a.department, 'UNKNOWN') AS current_department, coalesce(b.department, 'UNKNOWN') AS corrected_department,
       CAST(sum(a.n) AS BIGINT) AS transaction_rows, count(DISTINCT a.product_id) AS product_count,
       CAST(sum(coalesce(a.sales_value, 0) * a.n) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(a.margin * a.n) AS DECIMAL(28,2)) AS current_margin, CAST(sum(b.margin * a.n) AS DECIMAL(28,2)) AS corrected_margin
FROM a JOIN b ON a.product_id IS NOT DISTINCT FROM b.product_id AND a.sales_value IS NOT DISTINCT FROM b.sales_value
GROUP BY 1, 2
"""
