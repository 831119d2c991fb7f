"""The first load: source CSV files into empty raw tables, checked against what the source held."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import validation
from shelfscope.plans.loading import Layout, refresh_store_lookup
from shelfscope.sources import csv_files
from shelfscope.sources.schemas import RAW_SCHEMAS, STORE_LOOKUP_SCHEMA
from shelfscope.sources.sinks import write_version
from shelfscope.sources.tables import RawTables

TABLES = ["transaction_data", "product", "hh_demographic"]
#: How Spark names a line that doesn't fit its columns.
BAD_LINE = ("MALFORMED_RECORD_IN_PARSING", "MALFORMED_CSV_RECORD")
TOTALS_SCHEMA = "table_name string, expected_rows bigint"

log = logging.getLogger(__name__)


def load_table(spark: SparkSession, folder: str, name: str, layout: Layout) -> DataFrame:
    """Load all files of one raw table.  A line that doesn't fit its columns leaves the table empty."""
    path, schema = layout.raw(f"{name}_first_load"), RAW_SCHEMAS[name]
    empty = write_version(spark.createDataFrame([], schema), path)
    try:
        return write_version(csv_files.read_csv(spark, f"{folder}/{name}", schema), path)
    except (PySparkException, Py4JJavaError) as error:
        if not any(kind in str(error) for kind in BAD_LINE):
            raise
        log.warning("%s holds a line that does not fit; nothing was loaded", name)
        return empty


def load_sources(spark: SparkSession, folder: str, layout: Layout) -> RawTables:
    """Load the files of `folder` (one subfolder for each of TABLES), then one lookup row per distinct store."""
    transactions, products, demographics = (load_table(spark, folder, name, layout) for name in TABLES)
    no_stores = spark.createDataFrame([], STORE_LOOKUP_SCHEMA)
    stores = refresh_store_lookup(transactions, no_stores, Layout(f"{layout.root}/first_load"))
    return RawTables(transactions, products, demographics, stores)


def loaded_tables(raw: RawTables) -> dict[str, DataFrame]:
    return dict(zip(TABLES, (raw.transactions, raw.products, raw.demographics)))


def compare_with_source(loaded: RawTables, source: RawTables) -> DataFrame:
    """Per raw table: rows of the source and of the load, their difference, and loaded rows the source lacks."""
    parts = []
    given = loaded_tables(source)
    for name, table in loaded_tables(loaded).items():
        difference = F.col("stored_rows") - F.col("given_rows")
        passed = (difference == 0) & (F.col("changed_rows") == 0)
        parts.append(
            validation.compare_rows(table, given[name]).select(
                F.lit(name).alias("table_name"),
                F.col("given_rows").alias("source_rows"),
                F.col("stored_rows").alias("loaded_rows"),
                difference.alias("row_difference"),
                "changed_rows",
                F.when(passed, "PASS").otherwise("CHECK").alias("status"),
            )
        )
    return parts[0].union(parts[1]).union(parts[2])


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts that the source delivered beside its files, in the subfolder ``control_totals``."""
    schema = spark.createDataFrame([], TOTALS_SCHEMA).schema
    return csv_files.read_csv(spark, f"{folder}/control_totals", schema)
