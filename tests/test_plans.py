"""Physical plans: no Python evaluation, filters and projections reach the scan."""

import os

import pytest

from shelfscope.plans import runners

BATCH_JOBS = [
    name
    for name in dir(runners)
    if not name.startswith("_")
    and callable(getattr(runners, name))
    and getattr(getattr(runners, name), "__module__", "") == runners.__name__
    and name
    not in {
        "raw_tables",
        "star_of",
        "layout_of",
        "deliveries_of",
        # Jobs that write run their writes while being called; they are exercised in test_writes.
        "load_transaction_deliveries",
        "load_product_deliveries",
        "quarantine_delivery_lines",
        "incremental_delivery_ingest",
        "upsert_product_deliveries",
        "store_lookup_refresh",
        "margin_assumptions_build",
        "publish_analytics_layer",
        "reconcile_kpis",
        "write_clustered_fact",
        "build_warehouse_layers",
        "write_join_ready_tables",
        "report_measure_levels",
        "product_label_mapping",
        "nightly_delivery_run",
        "household_segment_clusters",
    }
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_in_plan(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(runners, name)(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(runners.time_range(spark, data_dir))
    assert "ReadSchema: struct<day:int,week_no:int>" in plan or "struct<day:int,week_no:int>" in plan


def test_fact_is_not_shuffled_by_department(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(runners.fact_sales(spark, data_dir))
    assert "hashpartitioning(department" not in plan


@pytest.fixture
def plain_session(spark):
    """A session with Spark's own settings for skew, where joins shuffle and any task over 4 KB counts as large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("name", ["product_performance", "sales_contribution", "brand_contribution", "manufacturer_contribution"])
def test_lines_of_a_hot_product_are_split(plain_session, name):
    from pyspark.sql import functions as F

    from shelfscope.operators import reports, summaries
    from shelfscope.plans.star import build_star
    from shelfscope.sources.tables import RawTables

    raw = RawTables.load(plain_session, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    hot = F.when(F.col("basket_id") % 3 == 0, F.lit(800001).cast("bigint")).otherwise(F.col("product_id"))
    lines = raw.transactions.withColumn("product_id", hot).repartition(6)  # only what several tasks wrote can be split
    star = build_star(RawTables(lines, raw.products, raw.demographics, raw.stores))
    job = getattr(reports, name, lambda star: summaries.product_performance(star.fact, star.products))
    out = job(star)
    out.collect()
    assert "SortMergeJoin(skew=true)" in _plan(out)


@pytest.mark.parametrize(
    "name",
    [
        "basket_summary",
        "flag_breakdown",
        "store_week_sales",
        "daypart_sales",
        "weekday_sales",
        "time_performance",
        "store_hour_sales",
        "promotion_before_after",
    ],
)
def test_reports_without_product_columns_do_not_read_products(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "product.parquet" not in _plan(getattr(runners, name)(spark, data_dir))


def test_lines_are_joined_before_columns_are_derived(spark):
    """A join that shuffles the lines moves the 12 columns as read, and none that can be worked out later."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = runners.fact_sales(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join LeftOuter") :]
    assert "total_discount_amount" not in below_join and "row_quality_flag" not in below_join
