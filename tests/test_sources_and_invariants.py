"""CSV file loads, catalog writes and invariants of the model."""

import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import model, reports, summaries
from shelfscope.plans import runners
from shelfscope.plans.star import build_star, measures
from shelfscope.sources.sinks import write_layer
from shelfscope.sources.tables import RawTables


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_write_layer_appends_and_replaces(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    location = os.path.join(scratch_dir, "layer-table")
    write_layer(df, "raw", "layer_probe", location)
    appended = write_layer(df, "raw", "layer_probe", location)
    assert appended.count() == 4
    replaced = write_layer(df, "raw", "layer_probe", location, mode="overwrite", comment="probe table")
    assert replaced.count() == 2
    bad = spark.createDataFrame([("department_unique", 1)], "`constraint` string, violating_rows bigint")
    with pytest.raises(ValueError):
        write_layer(df, "ref", "refused_probe", os.path.join(scratch_dir, "refused"), violations=bad)


def test_summaries_add_up_to_the_kpis(spark, data_dir):
    star = runners.star_of(spark, data_dir)
    kpi = summaries.kpi_baseline(star.fact).collect()[0]
    for table in [summaries.department_performance(star.fact), summaries.weekly_sales(star.fact),
                  summaries.product_performance(star.fact, star.products)]:
        assert table.agg(F.sum("total_sales")).collect()[0][0] == star.fact.agg(
            F.sum(F.coalesce("sales_value", F.lit(0)))).collect()[0][0]
        assert table.agg(F.sum("transaction_rows")).collect()[0][0] == kpi["transaction_rows"]
    customers = summaries.customer_summary(star.fact, star.households)
    null_household = star.fact.where(F.col("household_key").isNull()).agg(F.count(F.lit(1))).collect()[0][0]
    assert customers.agg(F.sum("transaction_rows")).collect()[0][0] + null_household == kpi["transaction_rows"]


def test_gross_is_sales_plus_discount(spark, data_dir):
    fact = runners.fact_sales(spark, data_dir)
    off = fact.where(F.col("estimated_gross_shelf_value")
                     != F.coalesce(F.col("sales_value"), F.lit(0)) + F.col("total_discount_amount"))
    assert off.count() == 0


def test_dimension_keys_are_unique(spark, data_dir):
    star = runners.star_of(spark, data_dir)
    for dim, keys in [(star.products, ["product_id"]), (star.households, ["household_key"]),
                      (star.stores, ["store_id"]), (star.calendar, ["day", "week_no"])]:
        assert dim.count() == dim.select(*keys).distinct().count()


def test_repartitioning_changes_nothing(spark, data_dir):
    raw = RawTables.load(spark, data_dir)
    shuffled = RawTables(raw.transactions.repartition(13, "store_id"), raw.products.repartition(3),
                         raw.demographics.repartition(2), raw.stores)
    a = summaries.department_performance(build_star(raw).fact)
    b = summaries.department_performance(build_star(shuffled).fact)
    assert _rows(a) == _rows(b)


def test_measures_slice_matches_report(spark, data_dir):
    star = runners.star_of(spark, data_dir)
    by_week = measures(star, ["total_sales", "basket_count"], by=["week_no"], null_as_zero=True)
    weekly = summaries.weekly_sales(star.fact).select("week_no", "total_sales", "basket_count")
    assert _rows(by_week) == _rows(weekly)


def test_generalized_report_levels(spark, data_dir):
    star = runners.star_of(spark, data_dir)
    by_brand = reports.sales_contribution(star, ("brand",))
    assert "share_of_parent" in by_brand.columns
    total = by_brand.agg(F.sum("total_sales")).collect()[0][0]
    assert total == star.fact.agg(F.sum("sales_value")).collect()[0][0]
    deep = reports.sales_contribution(star, ("department", "commodity_desc", "sub_commodity_desc"))
    assert deep.where(F.col("share_of_parent") > 1).count() == 0
    per_store = reports.time_performance(star, ("store_id", "retail_year"))
    assert per_store.count() > 0
    assert model.FACT_COLUMNS == star.fact.columns


def test_dimension_filters_restrict_the_fact(spark, data_dir):
    star = runners.star_of(spark, data_dir)
    names = ["total_sales", "transaction_rows", "basket_count"]
    by_year = measures(star, names, filters={"calendar": F.col("retail_year") == 1})
    direct = summaries.kpi_baseline(
        star.fact.where(F.col("day").isNotNull() & F.col("week_no").isNotNull() & (F.col("week_no") <= 52))
    ).select(*names)
    assert _rows(by_year) == _rows(direct)
    store_ids = [r[0] for r in star.stores.where(F.col("store_label").startswith("Store 1")).select("store_id").collect()]
    by_store = measures(star, names, filters={"stores": F.col("store_label").startswith("Store 1")})
    direct = summaries.kpi_baseline(star.fact.where(F.col("store_id").isin(store_ids))).select(*names)
    assert _rows(by_store) == _rows(direct)
    grouped = measures(star, ["transaction_rows"], by=["retail_year"])
    assert grouped.agg(F.sum("transaction_rows")).collect()[0][0] == star.fact.count()
