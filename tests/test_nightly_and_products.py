"""The nightly run stopped at every step, standard labels, and products bought together."""

import os
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN
from shelfscope.operators import affinity, labels
from shelfscope.plans import runners
from shelfscope.sources.schemas import PRODUCT_SCHEMA

from oracle import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_spellings_share_a_standard_label(spark):
    # Made-up labels for the test.
    spellings = ["CAFÉ", "café", " Café\t", "\xa0CAFÉ", "CAFE", None, "", " 　", "Unknown", "MEAT  PCKGD", "meat\npckgd", "MEAT-PCKGD"]
    products = spark.createDataFrame([(i, 1, s, "b", "c", "d", "") for i, s in enumerate([*spellings, "CAFE"])], PRODUCT_SCHEMA)
    found = {r.label: r for r in labels.product_label_mapping(products).where("level = 'department'").collect()}
    assert found.keys() == set(spellings)
    for names, standard in [(spellings[:4], "CAFÉ"), (["CAFE"], "CAFE"), (spellings[5:9], UNKNOWN), (spellings[9:11], "MEAT PCKGD"), (["MEAT-PCKGD"], "MEAT-PCKGD")]:
        assert {(found[n].standard_label, found[n].label_variants) for n in names} == {(standard, len(names))}
        assert labels.standard_label(standard) == standard
    assert found["CAFE"].product_rows == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_affinity_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(runners.product_affinity(spark, data_dir), data_dir, affinity.PRODUCT_AFFINITY_SQL)


def test_a_huge_basket_is_paired_in_shares(spark):
    # Made-up baskets: one holds 60 products, most others two or three of them.
    baskets = {0: set(range(60))} | {b: {b % 7, b % 11, 3} for b in range(1, 200)}
    rows = [(b, p) for b, held in baskets.items() for p in held] * 2 + [(None, 3), (5, None)]
    lines = spark.createDataFrame(rows, "basket_id bigint, product_id bigint")
    found = {(r.product_a, r.product_b): r.baskets_together for r in affinity.product_affinity(lines, Decimal("0.02"), at_once=7).collect()}
    expected = {pair: n for pair in combinations(range(60), 2) if (n := sum(set(pair) <= held for held in baskets.values())) >= 4}
    assert found == expected
    assert affinity.product_affinity(lines.where(F.lit(False))).count() == 0
