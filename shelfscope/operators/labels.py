"""One standard label for all spellings of a department, brand or commodity."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN

LEVELS = ["department", "brand", "commodity_desc", "sub_commodity_desc"]
#: Characters that Unicode calls white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def standard_label(label: str | None) -> str:
    """Upper case, accents composed, white space as single spaces; 'UNKNOWN' if nothing is left."""
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", label or "").upper())
    return WHITE_SPACE.sub(" ", text).strip(" ") or UNKNOWN


def product_label_mapping(products: DataFrame) -> DataFrame:
    """Every label of each level with its standard label, its product rows, and the spellings that share the standard.

    Spark has no function that composes accents, so this one step runs in
    Python, once per distinct label instead of once per product.
    """

    @F.arrow_udf("string")
    def standard(labels: pa.Array) -> pa.Array:
        return pa.array([standard_label(label) for label in labels.to_pylist()], pa.string())

    every = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), F.col(level).alias("label")) for level in LEVELS]))
    distinct = products.select(every).groupBy("level", "label").agg(F.count("*").alias("product_rows"))
    same = Window.partitionBy("level", "standard_label")
    return distinct.withColumn("standard_label", standard("label")).select(
        "level", "label", "standard_label", "product_rows", F.count("*").over(same).alias("label_variants")
    )
