"""Small hand-built tables covering every rule, boundary and tie of the model.

All rows below are made up for the tests.
"""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import lookups, model, summaries
from shelfscope.plans import loading
from shelfscope.plans.star import build_star, measures
from shelfscope.sources import deliveries as dl
from shelfscope.sources.schemas import (
    CSV_DELIVERY_SCHEMA,
    DEMOGRAPHIC_SCHEMA,
    MARGIN_SCHEMA,
    PRODUCT_SCHEMA,
    STORE_LOOKUP_SCHEMA,
    TRANSACTION_SCHEMA,
)
from shelfscope.sources.tables import RawTables


def m(x):
    return None if x is None else D(x)


TX = [
    (1, 9000000001, 1, 10, 2, m("10.00"), 7, m("-2.00"), 905, 1, m("-0.50"), m("-0.25")),
    (1, 9000000001, 1, 20, 1, m("5.00"), 7, m("0.00"), 905, 1, m("0.00"), m("0.00")),
    (1, 9000000002, 8, 10, 1, m("0.10"), 7, m("0.00"), 1830, 2, m("0.00"), m("0.00")),
    (1, 9000000002, 8, 10, 1, m("0.10"), 7, m("0.00"), 1830, 2, m("0.00"), m("0.00")),
    (2, 9000000003, 365, 30, 12000, m("600.00"), 8, m("1.00"), 15, 53, m("0.00"), m("0.00")),
    (2, 9000000003, 365, 40, 0, m("0.00"), 8, m("0.00"), 15, 53, m("0.00"), m("0.00")),
    (3, 9000000004, 729, 99, 1, m("4.00"), 8, None, 1200, 105, None, None),
    (3, 9000000004, 729, 20, -1, m("-0.25"), 8, m("0.00"), 1200, 105, m("0.00"), m("0.00")),
    (3, 9000000004, 729, 10, 1, m("-1.00"), 8, m("-1.00"), 1200, 105, m("0.00"), m("0.00")),
    (3, 9000000004, 729, 50, 1, m("0.00"), 8, m("-3.00"), 1200, 105, m("0.00"), m("0.00")),
    (None, 9000000005, 8, 10, -1, m("2.00"), None, m("0.00"), 700, 2, m("0.00"), m("0.00")),
    (2, 9000000006, 8, 20, None, None, 7, m("0.00"), 2359, 2, m("0.00"), m("0.00")),
]

PRODUCTS = [
    (10, 1, " GROCERY ", "National", "PIES", '12" pie, apple', "1 CT"),
    (10, 2, "FLORAL", "National", "ROSES", "RED", "1 CT"),
    (20, 1, "deli meat", "Private", "HAM", "SLICED", "8 OZ"),
    (30, 3, "KIOSK-GAS", "Private", "FUEL", "REGULAR", " "),
    (40, 3, " ", "", None, None, None),
    (50, 4, "SEAFOOD", "National", "FISH", "COD", "1 LB"),
    (60, 4, "FLORAL", "National", "TULIPS", "MIXED", "10 CT"),
    (None, 5, "TOYS", "National", "GAMES", "CARDS", "1 CT"),
]

DEMOGRAPHICS = [
    ("Age Group1", "X", "Level1", "Homeowner", "Group1", "2", " ", 1),
    ("Age Group2", "Y", "Level2", "Renter", "Group2", "3", "1", 1),
    (None, None, None, None, None, None, None, 2),
    ("Age Group3", "Z", "Level3", "Renter", "Group3", "1", "2", 4),
    ("Age Group4", "Z", "Level4", "Renter", "Group4", "1", "2", None),
]

# (discount, gross, pressure, department, rate, margin, flag) per line, in input order.
EXPECTED_FACT = [
    ("2.75", "12.75", "0.2157", "GROCERY", "0.2500", "2.50", "OK"),
    ("0.00", "5.00", "0.0000", "deli meat", "0.2200", "1.10", "OK"),
    ("0.00", "0.10", "0.0000", "GROCERY", "0.2500", "0.03", "OK"),
    ("0.00", "0.10", "0.0000", "GROCERY", "0.2500", "0.03", "OK"),
    ("1.00", "601.00", "0.0017", "KIOSK-GAS", "0.0800", "48.00", "OK"),
    ("0.00", "0.00", "0.0000", "UNKNOWN", "0.2500", "0.00", "Zero quantity"),
    ("0.00", "4.00", "0.0000", None, "0.2500", "1.00", "OK"),
    ("0.00", "-0.25", "0.0000", "deli meat", "0.2200", "-0.06", "Negative quantity"),
    ("1.00", "0.00", "0.0000", "GROCERY", "0.2500", "-0.25", "Negative sales value"),
    ("3.00", "3.00", "1.0000", "SEAFOOD", "0.2500", "0.00", "Zero sales value"),
    ("0.00", "2.00", "0.0000", "GROCERY", "0.2500", "0.50", "Missing key field"),
    ("0.00", "0.00", "0.0000", "deli meat", "0.2200", "0.00", "OK"),
]


@pytest.fixture
def raw(spark):
    stores = spark.createDataFrame([], STORE_LOOKUP_SCHEMA)
    return RawTables(
        transactions=spark.createDataFrame(TX, TRANSACTION_SCHEMA).withColumn("_order", F.monotonically_increasing_id()),
        products=spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
        demographics=spark.createDataFrame(DEMOGRAPHICS, DEMOGRAPHIC_SCHEMA),
        stores=stores,
    )


def test_fact_lines(raw):
    star = build_star(raw)
    fact = model.with_margin(
        model.with_quality_flag(model.with_discounts(raw.transactions)), model.rule_rates(star.products)
    ).orderBy("_order")
    got = [
        (
            str(r["total_discount_amount"]),
            str(r["estimated_gross_shelf_value"]),
            str(r["discount_pressure_pct"]),
            r["department"],
            str(r["estimated_margin_rate"]),
            str(r["estimated_gross_margin"]),
            r["row_quality_flag"],
        )
        for r in fact.collect()
    ]
    assert got == EXPECTED_FACT


def test_fact_keeps_every_line(raw):
    assert build_star(raw).fact.count() == len(TX)


def test_kpis(raw):
    row = summaries.kpi_baseline(build_star(raw).fact).collect()[0].asDict()
    assert row == {
        "total_sales": D("619.95"),
        "units_sold": 12006,
        "basket_count": 6,
        "transaction_rows": 12,
        "average_basket_value": D("103.33"),
        "total_discount_amount": D("7.75"),
        "estimated_gross_shelf_value": D("627.70"),
        "discount_pressure_pct": D("0.0123"),
        "estimated_gross_margin": D("52.85"),
        "estimated_margin_pct": D("0.0852"),
        "household_count": 3,
        "store_count": 2,
        "product_count": 6,
        "average_selling_price": D("0.05"),
        "average_units_per_basket": D("2001.00"),
        "sales_per_household": D("206.65"),
        "discounted_transaction_rows": 4,
        "discounted_transaction_row_pct": D("0.3333"),
        "flagged_transaction_rows": 5,
        "flagged_transaction_row_pct": D("0.4167"),
    }


def test_ungrouped_measures_equal_the_kpis(raw):
    star = build_star(raw)
    names = list(summaries.kpi_baseline(star.fact).columns)
    assert measures(star, names).collect() == summaries.kpi_baseline(star.fact).collect()


def test_dimensions(raw):
    star = build_star(raw)
    products = {r["product_id"]: r for r in star.products.collect()}
    assert sorted(products) == [10, 20, 30, 40, 50, 60]
    assert products[10]["manufacturer"] == 1 and products[10]["department"] == "GROCERY"
    assert products[10]["sub_commodity_desc"] == '12" pie, apple'
    assert products[40]["brand"] == "UNKNOWN" and products[30]["product_size"] == "UNKNOWN"
    households = {r["household_key"]: r for r in star.households.collect()}
    assert sorted(households) == [1, 2, 3]
    assert households[1]["age_group"] == "Age Group1" and households[1]["kid_category_desc"] == "UNKNOWN"
    assert households[2]["demographic_match_status"] == "Has demographic match"
    assert households[2]["age_group"] == "UNKNOWN"
    assert households[3]["demographic_match_status"] == "No demographic match"
    demo = {r["household_key"] for r in model.dim_demographics(raw.demographics).collect()}
    assert demo == {1, 2, 4}
    assert star.stores.count() == 2
    assert star.calendar.count() == 4
    margins = {r["department"]: r for r in star.margins.collect()}
    assert len(margins) == 7 and "TOYS" in margins


def test_summary_row_counts(raw):
    star = build_star(raw)
    departments = summaries.department_performance(star.fact)
    assert departments.count() == 5
    sea = departments.where(F.col("department") == "SEAFOOD").collect()[0]
    assert sea["estimated_margin_pct"] is None
    assert summaries.weekly_sales(star.fact).count() == 4


def test_promotion_flag_boundaries(spark):
    rows = [
        (1, D("10000.00"), D("4000.00")),
        (2, D("9999.99"), D("4000.00")),
        (3, D("15000.00"), D("5000.00")),
        (4, D("15000.00"), D("4999.99")),
    ]
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, pid, 1, 1, 1, s, D("0"), D("0"), D("0"), D("0"), D("0"), D("0"), d, s + d, D("0"), "X",
          D("0.25"), D("0"), "OK") for pid, s, d in rows],
        "household_key bigint, basket_id bigint, day int, week_no int, product_id bigint, store_id bigint, "
        "trans_time int, quantity int, sales_value decimal(12,2), retail_disc decimal(12,2), coupon_disc decimal(12,2), "
        "coupon_match_disc decimal(12,2), retail_discount_amount decimal(12,2), coupon_discount_amount decimal(12,2), "
        "coupon_match_discount_amount decimal(12,2), total_discount_amount decimal(14,2), "
        "estimated_gross_shelf_value decimal(15,2), discount_pressure_pct decimal(18,4), department string, "
        "estimated_margin_rate decimal(5,4), estimated_gross_margin decimal(18,2), row_quality_flag string",
    )
    products = spark.createDataFrame([], "product_id bigint, department string, brand string, commodity_desc string, "
                                         "sub_commodity_desc string, product_size string")
    got = {r["product_id"]: (r["promotion_risk_flag"], r["discount_pressure_pct"])
           for r in summaries.product_performance(lines, products).collect()}
    assert got[1][0] == "Review discount pressure"
    assert got[2][0] == "Normal"
    assert got[3][0] == "Review discount pressure"
    assert got[4] == ("Normal", D("0.2500"))


def test_value_band_boundaries(spark):
    df = spark.createDataFrame([(D("999.99"),), (D("1000.00"),), (D("4999.99"),), (D("5000.00"),)], "s decimal(22,2)")
    bands = [r[0] for r in df.select(summaries.value_band(F.col("s"), D("5000.00"), D("1000.00"))).collect()]
    assert bands == ["Low value", "Medium value", "Medium value", "High value"]


def test_calendar_arithmetic(spark):
    pairs = spark.createDataFrame([(0, 0), (1, 52), (7, 53), (8, 104), (8, 105)], "day int, week_no int")
    got = pairs.select(*model.calendar_columns(F.col("day"), F.col("week_no"))).collect()
    assert [r["retail_day_of_week"] for r in got] == [0, 1, 7, 1, 1]
    assert [r["retail_year"] for r in got] == [1, 1, 2, 2, 3]
    assert [r["retail_week_in_year"] for r in got] == [0, 52, 1, 52, 1]
    assert got[0]["day_label"] == "Day 0" and got[4]["week_label"] == "Week 105"


def test_margin_rule_order(spark):
    products = spark.createDataFrame(
        [(1, 1, "SEAFOOD DELI", "", "", "", ""), (2, 1, "VEGAS", "", "", "", ""), (3, 1, "\t", "", "", "", ""),
         (4, 1, "  ", "", "", "", "")],
        PRODUCT_SCHEMA,
    )
    got = {r["department"]: r for r in lookups.margin_assumptions(products).collect()}
    assert got["SEAFOOD DELI"]["estimated_margin_rate"] == D("0.2500")
    assert "Seafood" in got["SEAFOOD DELI"]["assumption_basis"]
    assert got["VEGAS"]["estimated_margin_rate"] == D("0.0800") and got["VEGAS"]["confidence_level"] == "Low"
    assert got["\t"]["estimated_margin_rate"] == D("0.2500")
    assert got["UNKNOWN"]["confidence_level"] == "Low"


def test_constraint_bounds(spark):
    rows = [("A", D("0")), ("B", D("1")), ("C", D("1.0001")), ("D", None), ("D", D("0.5"))]
    margins = spark.createDataFrame(
        [(d, r, "basis", "Medium", None) for d, r in rows], MARGIN_SCHEMA.simpleString().replace("decimal(5,4)", "decimal(6,4)")
    )
    got = dict(lookups.margin_constraint_violations(margins).collect())
    assert got == {
        "department_unique": 2,
        "department_not_null": 0,
        "rate_not_null": 1,
        "basis_not_null": 0,
        "rate_between_0_and_1": 1,
    }


def test_store_refresh_keeps_custom_labels_and_is_idempotent(spark, scratch_dir):
    import datetime
    import os

    existing = spark.createDataFrame(
        [(7, "Flagship", "hand made", datetime.datetime(2026, 1, 1))], STORE_LOOKUP_SCHEMA
    )
    tx = spark.createDataFrame(TX, TRANSACTION_SCHEMA)
    layout = loading.Layout(os.path.join(scratch_dir, "store-refresh"))
    first = {r["store_id"]: r for r in loading.refresh_store_lookup(tx, existing, layout).collect()}
    assert first[7]["store_label"] == "Flagship"
    assert first[8]["store_label"] == "Store 8"
    second = loading.refresh_store_lookup(tx, existing, layout)
    assert second.count() == 2


def test_empty_fact_gives_one_kpi_row(raw):
    row = summaries.kpi_baseline(build_star(raw).fact.limit(0)).collect()[0]
    assert row["transaction_rows"] == 0 and row["basket_count"] == 0
    assert row["total_sales"] is None and row["average_basket_value"] is None


def test_levels_without_lines_and_against_single_groupings(raw):
    from shelfscope.operators import reports

    star = build_star(raw)
    names = reports.LEVEL_MEASURES
    levels = reports.report_measure_levels(star)
    for level in ([], ["department"], ["department", "retail_year"]):
        name = "+".join(level) or "all"
        alone = measures(star, names, by=level).select(*level, *names)
        assert levels.where(F.col("level") == name).select(*level, *names).exceptAll(alone).isEmpty()
        assert levels.where(F.col("level") == name).count() == alone.count()
    empty = reports.report_measure_levels(star.replace(fact=star.fact.limit(0))).collect()
    assert [(r.level, r.basket_count, r.total_sales) for r in empty] == [("all", 0, None)]


def test_bad_csv_lines_refuse_their_file(spark):
    lines = [
        ("transaction_data_a.csv", 1, "header"),
        ("transaction_data_a.csv", 2, "1,2,3,4,5,6.00,7,0.00,900,1,0.00,0.00"),
        ("transaction_data_a.csv", 3, ""),
        ("transaction_data_b.csv", 1, "header"),
        ("transaction_data_b.csv", 2, "1,2,3,4,two,6.00,7,0.00,900,1,0.00,0.00"),
        ("transaction_data_b.csv", 3, "1,2,3,4,5,6.00,7,0.00,900,1,0.00,0.00"),
        ("transaction_data_c.csv", 1, "header"),
        ("transaction_data_c.csv", 2, "1,2,3,4,5,6.00,7,0.00,900"),
        ("transaction_data_d.csv", 1, "header"),
        ("transaction_data_d.csv", 2, ' 1,2,3,4,5,"1,234.50",7,0.00,900,1,0.00,0.00'),
        ("product_e.csv", 1, "header"),
        ("product_e.csv", 2, '5,1,"A ""B"", C",,"",x,  '),
    ]
    deliveries = spark.createDataFrame(lines, CSV_DELIVERY_SCHEMA)
    accepted, refused = dl.load_deliveries(deliveries, dl.TRANSACTIONS)
    assert [r["file_name"] for r in accepted.collect()] == ["transaction_data_a.csv"]
    assert sorted(r["file_name"] for r in refused.collect()) == [
        "transaction_data_b.csv", "transaction_data_c.csv", "transaction_data_d.csv"]
    products, _ = dl.load_deliveries(deliveries, dl.PRODUCTS)
    p = products.collect()[0]
    assert (p["department"], p["brand"], p["commodity_desc"], p["sub_commodity_desc"], p["curr_size_of_product"]) == (
        'A "B", C', None, "", "x", "  ")
    bad = {(r["file_name"], r["line_no"]) for r in dl.quarantined_lines(deliveries).collect()}
    assert bad == {("transaction_data_b.csv", 2), ("transaction_data_c.csv", 2), ("transaction_data_d.csv", 2)}


def test_quoted_field_of_any_length_and_carriage_return(spark):
    from shelfscope.sources import deliveries as dl

    # Made up: a product line with a very long quoted label, and a number with a stray carriage return.
    label = "x" * 200_000
    rows = [
        ("product_1.csv", 2, f'1,2,"{label}",National,a,b,c'),
        ("product_1.csv", 3, '2,2,"A ""B"", C",National,a,b,c'),
        ("transaction_data_1.csv", 2, "1,2,3,4,1,1.00,5,0.00,1200,1,0.00,0.00\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    products = dl.good_rows(dl.parsed_kind(lines, dl.PRODUCTS), dl.PRODUCTS)
    assert {r["product_id"]: r["department"] for r in products.collect()} == {1: label, 2: 'A "B", C'}
    assert [r["is_bad"] for r in dl.parsed_kind(lines, dl.TRANSACTIONS).collect()] == [True]
