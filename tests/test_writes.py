"""Jobs that write: round trips, reruns and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import loading, runners
from shelfscope.sources import deliveries as dl
from shelfscope.sources.schemas import PRODUCT_SCHEMA
from shelfscope.sources.sinks import write_clustered
from shelfscope.sources.tables import RawTables

from oracle import assert_same


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clustered_fact_round_trip_and_layout(spark, scratch_dir, data_dir):
    fact = runners.fact_sales(spark, data_dir)
    path = os.path.join(scratch_dir, "clustered")
    written = write_clustered(fact, path, partitions=4)
    assert _rows(written) == _rows(fact)
    folders = sorted(f for f in os.listdir(path) if f.startswith("week_no="))
    weeks = {r[0] for r in fact.select("week_no").distinct().collect()}
    assert len(folders) == len(weeks)
    for folder in folders[:5]:
        part = spark.read.parquet(os.path.join(path, folder))
        for f in [x for x in os.listdir(os.path.join(path, folder)) if x.endswith(".parquet")]:
            keys = [(r[0] is None, r[0], r[1] is None, r[1])
                    for r in spark.read.parquet(os.path.join(path, folder, f)).select("store_id", "product_id").collect()]
            assert keys == sorted(keys)
        assert part.count() > 0


def test_incremental_ingest_resumes_without_duplicates(spark, scratch_dir):
    # Made-up delivery lines for the test: two clean files and one with a bad line.
    header = "household_key,basket_id,day,product_id,quantity,sales_value,store_id,retail_disc,trans_time,week_no,coupon_disc,coupon_match_disc"
    good = "1,10,1,100,1,2.50,7,0.00,900,1,0.00,0.00"
    lines = []
    for name, body in [("transaction_data_1.csv", [good, good]), ("transaction_data_2.csv", [good]),
                       ("transaction_data_3.csv", [good, "x,10,1,100,1,2.50,7,0.00,900,1,0.00,0.00"])]:
        lines.append((name, 1, header))
        lines += [(name, i + 2, text) for i, text in enumerate(body)]
    deliveries = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    layout = loading.Layout(os.path.join(scratch_dir, "ingest"))
    # A first run that saw only the first file, as after a stop part-way through a delivery.
    loading.ingest_new_files(deliveries.where(F.col("file_name") == "transaction_data_1.csv"), dl.TRANSACTIONS, layout)
    # A rerun after a stop between writing rows and recording the file: the rows of file 2 exist, no ledger entry.
    partial = deliveries.where(F.col("file_name") == "transaction_data_2.csv")
    parsed = dl.parse_lines(dl.data_lines(partial), dl.TRANSACTIONS.schema)
    rows = parsed.select(*[f.name for f in dl.TRANSACTIONS.schema.fields], "file_name", "line_no")
    from shelfscope.sources.sinks import overwrite_partitions

    overwrite_partitions(rows.withColumn("load_id", F.concat(F.lit("file-"), F.sha2(F.col("file_name"), 256))),
                         layout.raw("transaction_data"), "load_id")
    ledger = loading.ingest_new_files(deliveries, dl.TRANSACTIONS, layout)
    again = loading.ingest_new_files(deliveries, dl.TRANSACTIONS, layout)
    assert _rows(ledger) == _rows(again)
    got = {r["file_name"]: (r["status"], r["data_lines"], r["loaded_rows"]) for r in ledger.collect()}
    assert got == {
        "transaction_data_1.csv": ("LOADED", 2, 2),
        "transaction_data_2.csv": ("LOADED", 1, 1),
        "transaction_data_3.csv": ("REFUSED", 2, 0),
    }
    loaded = spark.read.parquet(layout.raw("transaction_data"))
    assert loaded.count() == 3


def test_upsert_is_idempotent(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    layout = loading.Layout(os.path.join(scratch_dir, "upsert"))
    deliveries = runners.deliveries_of(spark, data_dir)
    base = RawTables.load(spark, data_dir).products
    first = loading.upsert_products(deliveries, base, layout)
    assert_same(first, data_dir, dl.UPSERT_PRODUCT_DELIVERIES_SQL)
    second = loading.upsert_products(deliveries, loading.current_products(spark, base, layout), layout)
    assert_same(second, data_dir, dl.UPSERT_PRODUCT_DELIVERIES_SQL)


def test_product_merge_follows_the_product_table(spark, tmp_path):
    # Made-up products: between two runs one is removed and one is new.
    def folder(name, ids):
        rows = [(i, 1, "GROCERY", "National", "A", "B", "1 OZ") for i in ids]
        spark.createDataFrame(rows, PRODUCT_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    lines = [("product_1.csv", 1, "header"), ("product_1.csv", 2, "2,1,DELI,National,A,B,1 OZ")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/csv_deliveries.parquet")
    for ids, expected in [([1, 2], [1, 2]), ([2, 3], [2, 3])]:
        folder("product", ids)
        spark.catalog.clearCache()
        merged = runners.upsert_product_deliveries(spark, str(tmp_path))
        assert sorted(r.product_id for r in merged.collect()) == expected


def _stopped_write(spark, table):
    """Leave behind what a write stopped half-way leaves: a newer folder without the mark of completion."""
    os.makedirs(os.path.join(table, "99999999-stopped", "_temporary"))


def test_product_master_survives_a_stopped_write(spark, scratch_dir):
    # Made-up products and a made-up delivery for the test.
    layout = loading.Layout(os.path.join(scratch_dir, "stopped-master"))
    base = spark.createDataFrame([(i, 1, "GROCERY", "National", "A", "B", "1 OZ") for i in range(4)], PRODUCT_SCHEMA)
    lines = [("product_1.csv", 1, ",".join(base.columns)), ("product_1.csv", 2, "2,1,DELI,National,A,B,1 OZ")]
    deliveries = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    expected = _rows(loading.upsert_products(deliveries, base, layout))
    assert [r[2] for r in expected] == ["GROCERY", "GROCERY", "DELI", "GROCERY"]
    _stopped_write(spark, layout.raw("product_master"))
    assert _rows(loading.current_products(spark, base, layout)) == expected
    again = loading.upsert_products(deliveries, loading.current_products(spark, base, layout), layout)
    assert _rows(again) == expected


def test_store_lookup_survives_a_stopped_write_and_follows_the_given_one(spark, scratch_dir, data_dir):
    layout = loading.Layout(os.path.join(scratch_dir, "stopped-lookup"))
    raw = RawTables.load(spark, data_dir)
    first = _rows(loading.refresh_store_lookup(raw.transactions, raw.stores, layout))
    _stopped_write(spark, layout.ref("store_lookup"))
    assert _rows(loading.refresh_store_lookup(raw.transactions, raw.stores, layout)) == first
    renamed = raw.stores.withColumn("store_label", F.lit("Corner shop"))
    later = loading.refresh_store_lookup(raw.transactions, renamed, layout)
    assert later.count() == len(first)
    assert later.where("store_label = 'Corner shop'").count() == raw.stores.count()


def test_delivery_jobs_share_a_workspace_without_repeating_rows(spark, scratch_dir):
    # A made-up delivery for the test.
    header = "household_key,basket_id,day,product_id,quantity,sales_value,store_id,retail_disc,trans_time,week_no,coupon_disc,coupon_match_disc"
    lines = [("transaction_data_1.csv", 1, header), ("transaction_data_1.csv", 2, "1,10,1,100,1,2.50,7,0.00,900,1,0.00,0.00")]
    deliveries = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    layout = loading.Layout(os.path.join(scratch_dir, "one-workspace"))
    loading.load_files(deliveries, dl.TRANSACTIONS, layout)
    loading.quarantine_and_load(deliveries, layout)
    loading.ingest_new_files(deliveries, dl.TRANSACTIONS, layout)
    for table in ("transaction_data", "transaction_data_whole_files", "transaction_data_good_lines"):
        assert spark.read.parquet(layout.raw(table)).count() == 1


def test_margin_build_refuses_a_broken_table(spark, scratch_dir):
    from shelfscope.operators import lookups

    layout = loading.Layout(os.path.join(scratch_dir, "margins"))
    products = spark.createDataFrame([(1, 1, "GROCERY", "", "", "", "")], "product_id bigint, manufacturer int, "
                                     "department string, brand string, commodity_desc string, "
                                     "sub_commodity_desc string, curr_size_of_product string")
    built = loading.rebuild_margins(products, layout)
    assert built.count() == 1
    broken = lookups.margin_assumptions(products).unionByName(lookups.margin_assumptions(products))
    assert dict(lookups.margin_constraint_violations(broken).collect())["department_unique"] == 2


def test_table_inventory_reports_a_missing_table(spark, scratch_dir, data_dir):
    from shelfscope.operators import profiling

    rows = {r["table_name"]: r for r in profiling.table_inventory(spark, data_dir, ["product", "no_such_table"]).collect()}
    assert rows["product"]["is_present"] and rows["product"]["schema_matches"]
    missing = rows["no_such_table"]
    assert not missing["is_present"] and not missing["schema_matches"] and missing["row_count"] is None


def test_clustered_write_uses_more_tasks_for_more_rows(spark, scratch_dir, monkeypatch):
    from shelfscope.sources import sinks

    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).selectExpr("1 week_no", "id % 40 store_id", "id product_id")
    written = sinks.write_clustered(rows, f"{scratch_dir}/clustered_by_rows")
    assert written.count() == 2000
    assert len(written.inputFiles()) > 15


def test_clustered_fact_is_sorted_before_columns_are_derived(spark, data_dir, monkeypatch):
    sorted_columns = []

    def write(df, *args, **options):
        sorted_columns.extend(df.columns)
        return write_clustered(df, *args, **options)

    monkeypatch.setattr(runners, "write_clustered", write)
    written = runners.write_clustered_fact(spark, data_dir)
    assert "sales_value" in sorted_columns and "discount_pressure_pct" not in sorted_columns
    assert _rows(written) == _rows(runners.fact_sales(spark, data_dir))
