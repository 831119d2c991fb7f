"""Lines, products and demographics stored by their join keys, for reports that join them again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.validation import compare_rows
from shelfscope.plans.loading import Layout
from shelfscope.sources.layers import open_layers, release, write_by_key
from shelfscope.sources.sinks import next_version
from shelfscope.sources.tables import RawTables

LAYER = "stored_by_key"
#: Table, place in RawTables, and the key it is stored by.
STORED = [
    ("transaction_data", "transactions", "product_id"),
    ("transaction_data", "transactions", "household_key"),
    ("product", "products", "product_id"),
    ("hh_demographic", "demographics", "household_key"),
]
#: Lines per bucket, and the most buckets that Spark takes by default, to the next lower power of two.
ROWS_PER_BUCKET, LEAST_BUCKETS, MOST_BUCKETS = 10_000_000, 8, 1 << 16


def write_join_ready(raw: RawTables, layout: Layout, buckets: int | None = None) -> DataFrame:
    """Store the four tables with all rows as given, and report on each as another session reads it.

    All have the same number of buckets, by default as many as the lines need, so that a join on a stored key
    reads bucket by bucket, without a shuffle.  They are found as ``stored_by_key.<table>_by_<key>``.
    """
    spark = raw.transactions.sparkSession
    if buckets is None:
        needed = raw.transactions.count() // ROWS_PER_BUCKET
        buckets = min(max(1 << needed.bit_length(), LEAST_BUCKETS), MOST_BUCKETS)
    written = []
    for name, part, key in STORED:
        stored_name = f"{name}_by_{key}"
        folder = next_version(spark, f"{layout.root}/{LAYER}/{stored_name}")
        written.append(write_by_key(getattr(raw, part), LAYER, stored_name, folder, key, buckets))
    release(spark, layout.root, written)

    reader = spark.newSession()
    open_layers(reader, layout.root)
    rows = []
    for name, part, key in STORED:
        stored = reader.table(f"{LAYER}.{name}_by_{key}")
        keys = stored.agg(F.count_distinct(key), F.count_if(F.col(key).isNull())).first()
        compared = compare_rows(stored, getattr(raw, part)).first()
        rows.append((name, key, compared.stored_rows, *keys, compared.changed_rows))
    schema = "table_name string, join_key string, row_count bigint, distinct_keys bigint, null_key_rows bigint, changed_rows bigint"
    return spark.createDataFrame(rows, schema)
