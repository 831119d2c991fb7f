"""What reports shuffle and keep: each line meets its product once, and sums stay narrow."""

import os

from shelfscope.functions.measures import BASE, MONEY_TYPES
from shelfscope.operators import reports
from shelfscope.plans import runners


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_share_of_all_sales_needs_no_second_join(spark):
    star = runners.star_of(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    for job in (reports.brand_contribution, reports.manufacturer_contribution, reports.sales_contribution):
        plan = _optimized(job(star))
        total = plan[plan.rindex("_grand_total") :]
        assert "Join" not in total


def test_money_is_summed_in_64_bits(spark):
    """A running sum is kept for every basket a task meets, so its width decides the memory of the task."""
    fact = runners.fact_sales(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    sums = fact.agg(*[BASE[name](True).alias(name) for name in MONEY_TYPES])
    assert {f.dataType.simpleString() for f in sums.schema} == {"bigint"}


def test_baskets_of_a_product_are_counted_without_its_sums(spark):
    plan = _optimized(runners.product_performance(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    counts = [line for line in plan.splitlines() if "count(distinct" in line]
    assert counts and not any("sum(" in line for line in counts)
