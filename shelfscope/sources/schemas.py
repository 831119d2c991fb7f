"""Declared schemas of the raw and reference tables.

Column order matters: delivered CSV fields bind to these columns by
position, and the table inventory compares stored tables against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 4)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("household_key", T.LongType()),
        T.StructField("basket_id", T.LongType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales_value", MONEY),
        T.StructField("store_id", T.LongType()),
        T.StructField("retail_disc", MONEY),
        T.StructField("trans_time", T.IntegerType()),
        T.StructField("week_no", T.IntegerType()),
        T.StructField("coupon_disc", MONEY),
        T.StructField("coupon_match_disc", MONEY),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("manufacturer", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("commodity_desc", T.StringType()),
        T.StructField("sub_commodity_desc", T.StringType()),
        T.StructField("curr_size_of_product", T.StringType()),
    ]
)

# classification_5 precedes classification_4 and the key comes last, as delivered.
DEMOGRAPHIC_SCHEMA = T.StructType(
    [
        T.StructField("classification_1", T.StringType()),
        T.StructField("classification_2", T.StringType()),
        T.StructField("classification_3", T.StringType()),
        T.StructField("homeowner_desc", T.StringType()),
        T.StructField("classification_5", T.StringType()),
        T.StructField("classification_4", T.StringType()),
        T.StructField("kid_category_desc", T.StringType()),
        T.StructField("household_key", T.LongType()),
    ]
)

STORE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_label", T.StringType()),
        T.StructField("source_note", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

MARGIN_SCHEMA = T.StructType(
    [
        T.StructField("department", T.StringType()),
        T.StructField("estimated_margin_rate", RATE),
        T.StructField("assumption_basis", T.StringType()),
        T.StructField("confidence_level", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CSV_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The raw tables a data folder holds, by table name.
RAW_SCHEMAS = {
    "transaction_data": TRANSACTION_SCHEMA,
    "product": PRODUCT_SCHEMA,
    "hh_demographic": DEMOGRAPHIC_SCHEMA,
    "store_lookup": STORE_LOOKUP_SCHEMA,
    "csv_deliveries": CSV_DELIVERY_SCHEMA,
}
