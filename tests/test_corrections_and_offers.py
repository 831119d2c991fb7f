"""Store weeks, corrected products, offers, withdrawn files and the exported model."""

import os
from decimal import Decimal

import pytest

from shelfscope.operators import affinity, trading
from shelfscope.plans import runners
from shelfscope.plans.loading import Layout


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_store_weeks_of_two_made_up_stores(spark):
    # Store 1 trades in weeks 1, 2, 5, 53 and 56; store 2 only in its second year.
    weeks = [(1, 1, 10), (1, 2, 7), (1, 5, None), (1, 53, 15), (1, 56, 3), (2, 60, 4), (None, 3, 1), (1, None, 1)]
    rows = [(store, week, None if s is None else Decimal(s)) for store, week, s in weeks]
    lines = spark.createDataFrame(rows, "store_id bigint, week_no int, sales_value decimal(12,2)")
    assert {tuple(r) for r in trading.like_for_like_sales(lines).collect()} == {(1, 1, 10, 15, 10, Decimal("0.5")), (2, 0, 0, 0, 4, None)}
    assert {tuple(r) for r in trading.store_trading_gaps(lines).collect()} == {(1, 3, 4, 2, 7), (1, 6, 52, 47, 7), (1, 54, 55, 2, 7)}


def test_offers_tell_close_confidences_apart(spark):
    # Two fractions that are one double: 10**17 / (10**17 + 1) and (10**17 - 1) / 10**17.
    rows = spark.createDataFrame([(10**17, 10**17 + 1), (10**17 - 1, 10**17)], "part bigint, whole bigint")
    first, second = (tuple(r) for r in rows.select(*affinity._digits("part", "whole")).collect())
    assert first > second


def test_corrections_add_up_to_the_department_report(spark):
    report = {r.department: (r.total_sales, r.estimated_gross_margin) for r in runners.department_performance(spark, folder("sf0.001")).collect()}
    moved = runners.product_correction_review(spark, folder("sf0.001")).groupBy("current_department").sum("total_sales", "current_margin")
    assert {r[0]: (r[1], r[2]) for r in moved.collect()} == report
