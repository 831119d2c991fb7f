"""Estimates and open-ended analyses against brute-force computations."""

import math
import os
import re
from decimal import Decimal

import pytest

from shelfscope.operators import approx, model
from shelfscope.plans import runners

from oracle import duckdb_rows


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = runners.approx_distinct_kpis(spark, data_dir).collect()[0]
    exact = duckdb_rows(
        data_dir,
        "SELECT count(DISTINCT household_key), count(DISTINCT basket_id), count(DISTINCT product_id), "
        "count(DISTINCT store_id) FROM transaction_data",
    )[0]
    for estimate, true in zip(got, exact):
        assert abs(estimate - true) <= 0.05 * true


def test_approx_distinct_is_exact_on_empty_input(spark, data_dir):
    empty = runners.raw_tables(spark, data_dir).transactions.limit(0)
    row = approx.approx_distinct_kpis(empty).collect()[0]
    assert tuple(row) == (0.0, 0.0, 0.0, 0.0)


def test_quantiles_are_actual_values_near_the_target_rank(spark, data_dir):
    got = {r["department"]: r for r in runners.approx_sales_quantiles(spark, data_dir).collect()}
    fact_rows = runners.fact_sales(spark, data_dir).select("department", "sales_value").collect()
    by_dept = {}
    for r in fact_rows:
        if r["sales_value"] is not None:
            by_dept.setdefault(r["department"] or "UNKNOWN", []).append(r["sales_value"])
    assert set(got) == set(by_dept)
    for dept, values in by_dept.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[dept][col]
            assert v in values
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_match_brute_force(spark, data_dir):
    got = {(r[0], r[1]) for r in runners.heavy_hitter_products(spark, data_dir).collect()}
    want = {tuple(r) for r in duckdb_rows(data_dir, approx.HEAVY_HITTER_PRODUCTS_SQL)}
    assert got == want


def test_household_segments_cover_every_shopper_once(spark, data_dir):
    out = runners.household_segment_clusters(spark, data_dir)
    rows = out.collect()
    keys = [r["household_key"] for r in rows]
    assert len(keys) == len(set(keys))
    shoppers = duckdb_rows(data_dir, "SELECT count(DISTINCT household_key) FROM transaction_data")[0][0]
    assert len(keys) == shoppers
    assert all(0 <= r["segment"] < 5 for r in rows)
    sales = dict(duckdb_rows(data_dir, "SELECT household_key, sum(coalesce(sales_value, 0)) FROM transaction_data "
                                       "WHERE household_key IS NOT NULL GROUP BY 1"))
    for r in rows:
        assert abs(r["total_sales"] - float(sales[r["household_key"]])) < 1e-6


def test_each_household_sits_in_its_nearest_segment(spark, data_dir):
    import numpy as np

    rows = runners.household_segment_clusters(spark, data_dir).collect()
    features = [c for c in rows[0].asDict() if c not in ("household_key", "segment")]
    x = np.array([[r[c] for c in features] for r in rows], dtype=float)
    std = x.std(axis=0, ddof=1)
    std[std == 0] = 1.0
    z = (x - x.mean(axis=0)) / std
    labels = np.array([r["segment"] for r in rows])
    centers = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    for point, label in zip(z, labels):
        distances = {k: float(((point - c) ** 2).sum()) for k, c in centers.items()}
        assert distances[label] <= min(distances.values()) + 1e-6
