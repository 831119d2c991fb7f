"""Exact ratios against Python's decimal arithmetic on random inputs."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.arithmetic import ratio
from shelfscope.operators import model

cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=-10**9, max_value=10**9)


def _exact(n: Decimal, d: Decimal, places: int):
    # Integer arithmetic, so no intermediate rounding can hide a half-way case.
    scale_n = -n.as_tuple().exponent
    scale_d = -d.as_tuple().exponent
    a = int(n.scaleb(scale_n)) * 10 ** (scale_d + places)
    b = int(d.scaleb(scale_d)) * 10 ** scale_n
    sign = -1 if (a < 0) != (b < 0) else 1
    q = (2 * abs(a) + abs(b)) // (2 * abs(b))
    return Decimal(sign * q).scaleb(-places)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_money_over_money(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio("n", "d", 4, 2, 2)).collect()]
    want = [None if d == 0 else _exact(n, d, 4) for n, d in rows]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_money_over_count(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(ratio("n", "d", 2, 2, 0)).collect()]
    want = [None if d == 0 else _exact(n, Decimal(d), 2) for n, d in rows]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**11), st.integers(-10**11, 10**11)), min_size=1, max_size=40))
def test_line_pressure_matches_decimal_division(spark, pairs):
    rows = [(Decimal(t).scaleb(-2), Decimal(t + s).scaleb(-2)) for t, s in pairs]
    df = spark.createDataFrame(rows, "total_discount_amount decimal(14,2), estimated_gross_shelf_value decimal(15,2)")
    got = [r[0] for r in df.select(model.line_pressure()).collect()]
    want = [Decimal("0.0000") if g == 0 else _exact(t, g, 4) for t, g in rows]
    assert got == want


def test_half_way_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("0.15"), 2)],
                               "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2, 2, 0)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.08")]
