"""Relations that outlive the session, the first load from files, and tables stored by their join keys."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from shelfscope.plans import join_ready
from shelfscope.plans.loading import Layout
from shelfscope.sources.schemas import DEMOGRAPHIC_SCHEMA, PRODUCT_SCHEMA, STORE_LOOKUP_SCHEMA, TRANSACTION_SCHEMA
from shelfscope.sources.tables import RawTables


@pytest.fixture
def raw(spark):
    return RawTables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


LATER_APPLICATION = """
import json, sys
from shelfscope.session import build_session
from shelfscope.sources.layers import open_layers
spark = build_session("local[2]", 2, extra_conf={"spark.sql.warehouse.dir": sys.argv[2]})
open_layers(spark, sys.argv[1])
found = {}
for layer in ("raw", "ref", "analytics"):
    for table in spark.catalog.listTables(layer):
        name = f"{layer}.{table.name}"
        rows = spark.table(name)
        found[name] = [table.description, rows.count(), [[f.name, f.dataType.simpleString(), f.metadata.get("comment")] for f in rows.schema]]
print("FOUND" + json.dumps(found))
"""


# Made-up products with every kind of text that CSV has to quote.
ODD_TEXTS = [None, "", " ", "a,b", 'say "hi"', '"', "two\nlines", "a\r\nb", " edge ", "\ttab", "é漢", "NULL", ",", '""', "#x", "a\\b"]


def _source(spark, odd=ODD_TEXTS):
    products = spark.createDataFrame([(i, 1, t, "b", t, None, "") for i, t in enumerate(odd)] + [(None,) * 7] * 2, PRODUCT_SCHEMA)
    lines = spark.sql("SELECT id % 3, id, 1, id, -1, 2.50, id % 4, -0.10, 900, 1, 0.00, NULL FROM range(20)")
    lines = spark.createDataFrame([tuple(r) for r in lines.collect()] + [(None,) * 12], TRANSACTION_SCHEMA)
    people = spark.createDataFrame([("25-34", "A", None, "", "x", "1", "None/Unknown", 7)], DEMOGRAPHIC_SCHEMA)
    return RawTables(lines, products, people, spark.createDataFrame([], STORE_LOOKUP_SCHEMA))


def test_stored_keys_join_without_a_shuffle(spark, raw, scratch_dir):
    layout = Layout(os.path.join(scratch_dir, "join-ready"))
    report = join_ready.write_join_ready(raw, layout)
    for row in report.collect():
        given = getattr(raw, {"transaction_data": "transactions", "product": "products"}.get(row.table_name, "demographics"))
        keys = given.agg(F.count_distinct(row.join_key), F.count_if(F.col(row.join_key).isNull())).first()
        assert (row.row_count, row.distinct_keys, row.null_key_rows, row.changed_rows) == (given.count(), *keys, 0)
    assert _rows(join_ready.write_join_ready(raw, layout)) == _rows(report)
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for key, other in [("product_id", "product"), ("household_key", "hh_demographic")]:
        lines, others = (later.table(f"stored_by_key.{t}_by_{key}") for t in ("transaction_data", other))
        joined = lines.join(others, key)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        given = raw.transactions.join(raw.products if key == "product_id" else raw.demographics, key)
        assert joined.count() == given.count()
