"""Household cohorts, product classes and edited margin rates."""

import os
from decimal import Decimal

import pytest

from shelfscope.operators import assortment, cohorts
from shelfscope.plans import runners

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_and_classes_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(runners.household_retention(spark, data_dir), data_dir, cohorts.HOUSEHOLD_RETENTION_SQL)
    assert_same(runners.product_abc_classes(spark, data_dir), data_dir, assortment.PRODUCT_ABC_CLASSES_SQL)


def test_classes_of_a_small_assortment(spark):
    # Made-up sales for the test: shares of 80%, 15% and 5%, the last two products at 5% and 0.
    sales = [(1, Decimal("80.00")), (2, Decimal("15.00")), (3, Decimal("5.00")), (4, None), (None, Decimal("9.00"))]
    rows = assortment.product_abc_classes(spark.createDataFrame(sales, "product_id bigint, sales_value decimal(12,2)"))
    got = {r["product_id"]: (r["sales_rank"], r["abc_class"], r["cumulative_share"]) for r in rows.collect()}
    assert got == {1: (1, "A", Decimal("0.8000")), 2: (2, "B", Decimal("0.9500")), 3: (3, "C", 1), 4: (4, "C", 1)}


def test_edited_rates_change_only_their_departments(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = {r["department"]: r for r in runners.department_performance(spark, data_dir).collect()}
    after = runners.edited_margin_rates(spark, data_dir).collect()
    assert len(after) == len(before)
    for r in after:
        assert r["total_sales"] == before[r["department"]]["total_sales"]
        assert r["original_margin"] == before[r["department"]]["estimated_gross_margin"]
        assert (r["margin_change"] != 0) == (r["department"] in ("GROCERY", "FLORAL"))
    refused = runners.edited_margin_rates(spark, data_dir, [("GROCERY", Decimal("0.3")), ("DELI", Decimal("1.5"))])
    assert all(r["margin_change"] == 0 for r in refused.collect())


def test_a_department_without_sales_values_has_zero_margin(spark):
    # A made-up department whose lines carry no amount.
    from shelfscope.operators import lookups, model
    from shelfscope.sources.schemas import PRODUCT_SCHEMA

    products = spark.createDataFrame([(1, 1, "SPIRITS", "b", "c", "d", "")], PRODUCT_SCHEMA)
    lines = spark.sql("SELECT 1L AS product_id, CAST(NULL AS DECIMAL(12,2)) AS sales_value")
    margins = lookups.margin_assumptions(products)
    row = model.margin_changes(lines, model.dim_product(products), margins, margins).first()
    assert tuple(row) == ("SPIRITS", 0, 0, 0, 0)
