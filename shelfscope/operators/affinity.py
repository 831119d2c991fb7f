"""Products that are bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators.model import shuffled_anew
from shelfscope.sources.tables import materialize

#: Share of all baskets that has to hold a pair.
MIN_SUPPORT = Decimal("0.001")
#: Products of a basket that are paired with the others in one place.
PAIRED_AT_ONCE = 500


def frequent_pairs(transactions: DataFrame, min_support: Decimal = MIN_SUPPORT, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all baskets hold, with the baskets of both, of each and of all.

    Only products that are frequent enough by themselves can be part of such
    a pair; all others are dropped before any pair is made.  A basket with
    very many products is spread over tasks: each pairs ``at_once`` of its
    products with all of them.
    """
    held = transactions.where("basket_id IS NOT NULL AND product_id IS NOT NULL").select("basket_id", "product_id").distinct()
    baskets = held.agg(F.count_distinct("basket_id").alias("baskets"))
    holding = held.groupBy("product_id").agg(F.count("*").alias("holding"))
    least = F.col("baskets").cast(T.DecimalType(20, 0)) * F.lit(min_support)
    frequent = holding.crossJoin(F.broadcast(baskets)).where(F.col("holding") >= least)  # one row beside each product

    common = held.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = common.groupBy("basket_id").agg(F.count("*").alias("size")).where("size > 1")
    shares = F.ceil(F.col("size") / at_once).cast("int")
    sized = common.join(sizes.select("basket_id", shares.alias("shares")), "basket_id")
    first = sized.select("basket_id", F.pmod(F.hash("product_id"), "shares").alias("share"), F.col("product_id").alias("product_a"))
    second = sized.select("basket_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("product_id").alias("product_b"))
    together = (
        first.join(second, ["basket_id", "share"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_together"))
    )
    of_a = frequent.select(F.col("product_id").alias("product_a"), F.col("holding").alias("holding_a"), "baskets")
    of_b = frequent.select(F.col("product_id").alias("product_b"), F.col("holding").alias("holding_b"))
    return together.join(of_a, "product_a").where(F.col("baskets_together") >= least).join(of_b, "product_b")


def product_affinity(transactions: DataFrame, min_support: Decimal = MIN_SUPPORT, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """The frequent pairs of products, and how far the baskets that hold both exceed chance."""
    both, n, a, b = (F.col(c).cast("double") for c in ("baskets_together", "baskets", "holding_a", "holding_b"))
    return frequent_pairs(transactions, min_support, at_once).select(
        "product_a",
        "product_b",
        "baskets_together",
        (both / n).alias("support"),
        (both / a).alias("confidence_a_to_b"),
        (both / b).alias("confidence_b_to_a"),
        (both * n / (a * b)).alias("lift"),
    )


def _digits(part: str, whole: str) -> list[Column]:
    """The first 36 decimal places of a fraction, as two numbers to sort by.

    Doubles may round two confidences to one value; fractions of counts
    below 10**18 differ within these places.
    """
    shift, part, whole = (F.lit(10**18).cast("decimal(19,0)"), *(F.col(c).cast("decimal(19,0)") for c in (part, whole)))
    rest = ((part * shift) % whole).cast("decimal(19,0)")
    return [F.call_function("div", part * shift, whole), F.call_function("div", rest * shift, whole)]


def household_product_offers(transactions: DataFrame, min_support: Decimal = MIN_SUPPORT, offers: int = 10) -> DataFrame:
    """Products a household never bought that most often share baskets with one it buys, best first.

    The number of frequent pairs depends on how many products a usual basket
    holds, not on the number of baskets.  So every household meets a bounded
    number of candidates, however many there are.
    """
    pairs = frequent_pairs(transactions, min_support)
    sides = [("product_a", "product_b", "holding_a"), ("product_b", "product_a", "holding_b")]
    rules = [
        pairs.select(F.col(a).alias("because_product_id"), F.col(b).alias("product_id"), "baskets_together", F.col(held).alias("holding"))
        for a, b, held in sides
    ]
    rules = materialize(rules[0].union(rules[1]))
    high, low = _digits("baskets_together", "holding")
    confidence = F.col("baskets_together").cast("double") / F.col("holding").cast("double")
    best_first = F.struct((-high).alias("high"), (-low).alias("low"), "because_product_id", confidence.alias("confidence"))
    rules = rules.select("because_product_id", "product_id", best_first.alias("rule"))

    bought = transactions.where("household_key IS NOT NULL AND product_id IS NOT NULL").select("household_key", "product_id").distinct()
    led_to = bought.withColumnRenamed("product_id", "because_product_id").join(shuffled_anew(rules), "because_product_id")
    candidates = led_to.groupBy("household_key", "product_id").agg(F.min("rule").alias("rule"))
    new = candidates.join(bought, ["household_key", "product_id"], "left_anti")
    order = Window.partitionBy("household_key").orderBy("rule.high", "rule.low", "product_id")
    ranked = new.withColumn("offer_rank", F.row_number().over(order)).where(F.col("offer_rank") <= offers)
    return ranked.select("household_key", "offer_rank", "product_id", "rule.confidence", "rule.because_product_id")


PRODUCT_AFFINITY_SQL = """
WITH held AS (SELECT DISTINCT basket_id, product_id FROM transaction_data WHERE basket_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT basket_id) AS n FROM held),
h AS (SELECT product_id, count(*) AS h FROM held GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
      FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, baskets_together::DOUBLE / n AS support,
       baskets_together::DOUBLE / ha.h AS confidence_a_to_b, baskets_together::DOUBLE / hb.h AS confidence_b_to_a,
       baskets_together::DOUBLE * n / (ha.h::DOUBLE * hb.h) AS lift
FROM p, n, h ha, h hb WHERE ha.product_id = product_a AND hb.product_id = product_b AND baskets_together >= 0.001 * n
"""

HOUSEHOLD_PRODUCT_OFFERS_SQL = f"""
WITH pairs AS ({PRODUCT_AFFINITY_SQL}),
rules AS (SELECT product_a AS because_product_id, product_b AS product_id, confidence_a_to_b AS confidence FROM pairs
          UNION ALL SELECT product_b, product_a, confidence_b_to_a FROM pairs),
bought AS (SELECT DISTINCT household_key, product_id FROM transaction_data WHERE household_key IS NOT NULL AND product_id IS NOT NULL),
led AS (
    SELECT b.household_key, r.*, row_number() OVER (PARTITION BY b.household_key, r.product_id ORDER BY confidence DESC, because_product_id) AS best
    FROM bought b JOIN rules r ON b.product_id = r.because_product_id
    WHERE (b.household_key, r.product_id) NOT IN (SELECT (household_key, product_id) FROM bought)),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY household_key ORDER BY confidence DESC, product_id) AS INTEGER) AS offer_rank
    FROM led WHERE best = 1)
SELECT household_key, offer_rank, product_id, confidence, because_product_id FROM ranked WHERE offer_rank <= 10
"""
