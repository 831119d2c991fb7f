"""Data-quality profiles of the raw tables.

Profiles read uncleaned data and never change it.  Each is one pass of
aggregates over a table; keyed diagnostics aggregate the large side before
any join, so a hot key (one store or product holding a large share of the
lines) is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.cleaning import is_blank
from shelfscope.functions.measures import MATCHED, UNMATCHED
from shelfscope.sources.schemas import RAW_SCHEMAS, TRANSACTION_SCHEMA
from shelfscope.sources.tables import table_path

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
NULL_CHECKED = ["household_key", "basket_id", "day", "product_id", "quantity", "sales_value", "store_id", "week_no"]
PRODUCT_BLANK_CHECKED = ["department", "brand", "commodity_desc", "sub_commodity_desc"]
HOUSEHOLD_BLANK_CHECKED = ["classification_1", "classification_2", "classification_3", "homeowner_desc", "kid_category_desc"]
DISCOUNTS = ["retail_disc", "coupon_disc", "coupon_match_disc"]


def _rows() -> Column:
    return F.count(F.lit(1))


# Column sets of the one-row profiles, by output name, shared by the single
# profiles and the combined quality summary (one scan per table).

def _agg(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.agg(*[c.alias(n) for n, c in cols.items()])


def transaction_null_columns() -> dict[str, Column]:
    cols = {"total_rows": _rows()}
    cols.update({f"missing_{c}": F.count_if(F.col(c).isNull()) for c in NULL_CHECKED})
    return cols


def value_range_columns() -> dict[str, Column]:
    q, s = F.col("quantity"), F.col("sales_value")
    return {
        "total_rows": _rows(),
        "negative_quantity_rows": F.count_if(q < 0),
        "zero_quantity_rows": F.count_if(q == 0),
        "quantity_over_100_rows": F.count_if(q > 100),
        "negative_sales_rows": F.count_if(s < 0),
        "zero_sales_rows": F.count_if(s == 0),
        "sales_over_500_rows": F.count_if(s > 500),
        "min_quantity": F.min(q),
        "max_quantity": F.max(q),
        "min_sales_value": F.min(s),
        "max_sales_value": F.max(s),
    }


def discount_sign_columns() -> dict[str, Column]:
    cols = {"total_rows": _rows()}
    for d in DISCOUNTS:
        c = F.col(d)
        cols.update(
            {
                f"{d}_negative_rows": F.count_if(c < 0),
                f"{d}_zero_rows": F.count_if(c == 0),
                f"{d}_positive_rows": F.count_if(c > 0),
                f"min_{d}": F.min(c),
                f"max_{d}": F.max(c),
            }
        )
    return cols


def time_range_columns() -> dict[str, Column]:
    return {
        "min_day": F.min("day"),
        "max_day": F.max("day"),
        "distinct_days": F.count_distinct(F.col("day")),
        "min_week_no": F.min("week_no"),
        "max_week_no": F.max("week_no"),
        "distinct_weeks": F.count_distinct(F.col("week_no")),
    }


def hierarchy_columns() -> dict[str, Column]:
    return {
        "distinct_departments": F.count_distinct(F.col("department")),
        "distinct_commodities": F.count_distinct(F.col("commodity_desc")),
        "distinct_sub_commodities": F.count_distinct(F.col("sub_commodity_desc")),
        "distinct_brands": F.count_distinct(F.col("brand")),
    }


def transaction_nulls(transactions: DataFrame) -> DataFrame:
    """Total rows and NULL counts of the key and measure columns."""
    return _agg(transactions, transaction_null_columns())


def product_blanks(products: DataFrame) -> DataFrame:
    """Total rows, NULL ids and NULL-or-blank hierarchy labels."""
    return products.agg(
        _rows().alias("total_rows"),
        F.count_if(F.col("product_id").isNull()).alias("missing_product_id"),
        *[F.count_if(is_blank(c)).alias(f"blank_{c}") for c in PRODUCT_BLANK_CHECKED],
    )


def household_blanks(demographics: DataFrame) -> DataFrame:
    """Total rows, NULL keys and NULL-or-blank demographic labels."""
    return demographics.agg(
        _rows().alias("total_rows"),
        F.count_if(F.col("household_key").isNull()).alias("missing_household_key"),
        *[F.count_if(is_blank(c)).alias(f"blank_{c}") for c in HOUSEHOLD_BLANK_CHECKED],
    )


def key_uniqueness_row(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct non-NULL keys and their difference for one table."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        _rows().alias("total_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    ).withColumn("duplicate_key_rows", F.col("total_rows") - F.col("distinct_keys"))


def key_uniqueness(products: DataFrame, demographics: DataFrame) -> DataFrame:
    """How far the product and household keys are from unique."""
    return key_uniqueness_row(products, "product_id", "product").unionByName(
        key_uniqueness_row(demographics, "household_key", "hh_demographic")
    )


def duplicate_keys(df: DataFrame, key: str, n: int = 50) -> DataFrame:
    """Keys seen on more than one row (NULL is one group), most repeated first."""
    counts = df.groupBy(key).agg(_rows().alias("row_count")).where(F.col("row_count") > 1)
    return counts.orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last()).limit(n)


def duplicate_rows(transactions: DataFrame) -> DataFrame:
    """Distinct repeated row values and the surplus rows they make.

    Rows are equal when all twelve columns are equal, NULL equal to NULL.
    """
    groups = transactions.groupBy(*TRANSACTION_COLUMNS).agg(_rows().alias("n")).where(F.col("n") > 1)
    return groups.agg(
        F.count(F.lit(1)).alias("duplicated_row_patterns"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast(T.LongType()).alias("extra_duplicate_rows"),
    )


def value_ranges(transactions: DataFrame) -> DataFrame:
    """Negative, zero and outlying quantities and sales, with min and max."""
    return _agg(transactions, value_range_columns())


UNUSUAL_COLUMNS = [
    "household_key",
    "basket_id",
    "day",
    "product_id",
    "quantity",
    "sales_value",
    "store_id",
    "retail_disc",
    "coupon_disc",
    "coupon_match_disc",
]


def unusual_lines(transactions: DataFrame, n: int = 100) -> DataFrame:
    """The most extreme lines with non-positive or very large quantity or sales."""
    q, s = F.col("quantity"), F.col("sales_value")
    suspicious = (q <= 0) | (q > 100) | (s <= 0) | (s > 500)
    ordered = transactions.where(suspicious).orderBy(
        s.desc_nulls_first(),
        q.desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in ["household_key", "basket_id", "day", "product_id", "store_id"]],
    )
    return ordered.limit(n).select(*UNUSUAL_COLUMNS)


def discount_signs(transactions: DataFrame) -> DataFrame:
    """Sign counts, min and max of the three raw discount columns."""
    return _agg(transactions, discount_sign_columns())


def gross_value_check(transactions: DataFrame) -> DataFrame:
    """Reconstructed gross value against sales; gross is NULL if any input is."""
    gross = F.col("sales_value") + F.abs("retail_disc") + F.abs("coupon_disc") + F.abs("coupon_match_disc")
    return transactions.select(gross.cast(T.DecimalType(15, 2)).alias("g"), "sales_value").agg(
        _rows().alias("total_rows"),
        F.count_if(F.col("g") < F.col("sales_value")).alias("gross_value_below_sales_rows"),
        F.min("g").alias("min_estimated_gross_value"),
        F.max("g").alias("max_estimated_gross_value"),
    )


def _product_ids(products: DataFrame) -> DataFrame:
    return products.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def orphan_product_rows(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id is NULL or absent from the product table."""
    lines_per_product = transactions.groupBy("product_id").agg(_rows().alias("n"))
    orphans = lines_per_product.join(_product_ids(products), "product_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("orphan_product_rows"))


def orphan_product_keys(transactions: DataFrame, products: DataFrame, n: int = 50) -> DataFrame:
    """Product ids sold but missing from the product table, by line count."""
    lines_per_product = transactions.groupBy("product_id").agg(_rows().alias("transaction_rows"))
    orphans = lines_per_product.join(_product_ids(products), "product_id", "left_anti")
    return orphans.orderBy(F.col("transaction_rows").desc(), F.col("product_id").asc_nulls_last()).limit(n).select(
        "product_id", "transaction_rows"
    )


def _households(transactions: DataFrame) -> DataFrame:
    return transactions.select("household_key").where(F.col("household_key").isNotNull()).distinct()


def household_coverage(transactions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Shopping households with and without a demographic record."""
    demo_keys = demographics.select("household_key").where(F.col("household_key").isNotNull()).distinct()
    flagged = _households(transactions).join(
        demo_keys.withColumn("_has", F.lit(True)), "household_key", "left"
    )
    return flagged.agg(
        _rows().alias("distinct_transaction_households"),
        F.count_if(F.col("_has")).alias("households_with_demographic_record"),
    ).withColumn(
        "transaction_households_without_demographic_record",
        F.col("distinct_transaction_households") - F.col("households_with_demographic_record"),
    )


def demographic_match_rows(transactions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Lines by match status against the raw, undeduplicated demographic table.

    A line whose household has k demographic rows counts k times as matched,
    exactly as a join of the raw tables would, but the count is computed from
    per-household totals so no line is ever paired k times.
    """
    lines = transactions.groupBy("household_key").agg(_rows().alias("lines"))
    demo_rows = (
        demographics.where(F.col("household_key").isNotNull()).groupBy("household_key").agg(_rows().alias("k"))
    )
    joined = lines.join(demo_rows, "household_key", "left")
    matched = F.col("k").isNotNull()
    status = F.when(matched, F.lit(MATCHED)).otherwise(F.lit(UNMATCHED))
    weight = F.when(matched, F.col("lines") * F.col("k")).otherwise(F.col("lines"))
    return (
        joined.groupBy(status.alias("demographic_match_status"))
        .agg(F.sum(weight).cast(T.LongType()).alias("transaction_rows"))
    )


def store_reconciliation(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct trading stores against rows of the store lookup."""
    trading = transactions.agg(
        F.lit("distinct_transaction_stores").alias("metric"), F.count_distinct(F.col("store_id")).alias("value")
    )
    listed = stores.agg(F.lit("store_lookup_rows").alias("metric"), _rows().alias("value"))
    return trading.unionByName(listed)


def orphan_store_keys(transactions: DataFrame, stores: DataFrame, n: int = 50) -> DataFrame:
    """Trading stores missing from the lookup, by line count; NULL stores excluded."""
    per_store = (
        transactions.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(_rows().alias("transaction_rows"))
    )
    missing = per_store.join(stores.select("store_id"), "store_id", "left_anti")
    return missing.orderBy(F.col("transaction_rows").desc(), F.col("store_id").asc()).limit(n)


def time_range(transactions: DataFrame) -> DataFrame:
    """Span and distinct count of days and weeks."""
    return _agg(transactions, time_range_columns())


def week_day_spans(transactions: DataFrame, n: int = 20) -> DataFrame:
    """First and last day, distinct days and lines of the earliest ``n`` weeks."""
    spans = transactions.groupBy("week_no").agg(
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.count_distinct(F.col("day")).alias("distinct_days_in_week"),
        _rows().alias("transaction_rows"),
    )
    return spans.orderBy(F.col("week_no").asc_nulls_last()).limit(n)


def hierarchy_cardinality(products: DataFrame) -> DataFrame:
    """Distinct raw departments, commodities, sub-commodities and brands."""
    return _agg(products, hierarchy_columns())


def products_per_department(products: DataFrame) -> DataFrame:
    """Product rows per raw department label, largest first."""
    return (
        products.groupBy("department")
        .agg(_rows().alias("product_rows"))
        .orderBy(F.col("product_rows").desc(), F.col("department").asc_nulls_last())
    )


def raw_department_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and sales per raw department over the undeduplicated product table.

    A line pairs with every product row of its id, so repeated ids multiply
    lines; lines are first totalled per product id, then weighted.
    """
    per_product = (
        transactions.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_rows().alias("lines"), F.sum("sales_value").alias("sales"))
    )
    pairs = per_product.join(products.select("product_id", "department"), "product_id", "inner")
    return pairs.groupBy("department").agg(
        F.sum("lines").cast(T.LongType()).alias("transaction_rows"),
        F.sum("sales").cast(T.DecimalType(22, 2)).alias("total_sales"),
    ).orderBy(F.col("total_sales").desc_nulls_first(), F.col("department").asc_nulls_last())


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, for a person to eyeball."""
    return df.limit(n)


def table_inventory(spark: SparkSession, data_dir: str, names: Sequence[str] = (
    "transaction_data", "product", "hh_demographic", "store_lookup")) -> DataFrame:
    """Presence, column count, schema match and row count of each raw table.

    Only the Parquet footers are read on the driver; rows are counted by the
    executors.  A missing table reports NULL counts.
    """
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("is_present", T.BooleanType()),
            T.StructField("column_count", T.IntegerType()),
            T.StructField("schema_matches", T.BooleanType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    parts = []
    for name in names:
        path = table_path(data_dir, name)
        try:
            df = spark.read.parquet(path)
            actual = [(f.name, f.dataType) for f in df.schema.fields]
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, False, None, False, None)], schema))
            continue
        declared = [(f.name, f.dataType) for f in RAW_SCHEMAS[name].fields]
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("is_present"),
                F.lit(len(actual)).cast(T.IntegerType()).alias("column_count"),
                F.lit(actual == declared).alias("schema_matches"),
                _rows().alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_row_counts(
    tables: Mapping[str, DataFrame], expected: Sequence[tuple[str, int]] | DataFrame
) -> DataFrame:
    """Actual against expected rows per table, 'PASS' when equal else 'CHECK'.

    ``expected`` holds (table_name, expected_rows) pairs, as a list or as a
    DataFrame.  Only names present both in ``tables`` and in ``expected`` are
    reported.
    """
    spark = next(iter(tables.values())).sparkSession
    if isinstance(expected, DataFrame):
        wanted = expected.select(F.col("table_name"), F.col("expected_rows").cast(T.LongType()))
    else:
        wanted = spark.createDataFrame(
            list(expected),
            T.StructType([T.StructField("table_name", T.StringType()), T.StructField("expected_rows", T.LongType())]),
        )
    counts = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), _rows().alias("actual_rows"))
        counts = part if counts is None else counts.unionByName(part)
    joined = wanted.join(counts, "table_name", "inner")
    diff = F.col("actual_rows") - F.col("expected_rows")
    return joined.select(
        "table_name",
        "expected_rows",
        "actual_rows",
        diff.alias("row_difference"),
        F.when(diff == 0, F.lit("PASS")).otherwise(F.lit("CHECK")).alias("status"),
    )


def _as_metrics(one_row: DataFrame, metrics: Sequence[tuple[str, str | Column, str]]) -> DataFrame:
    """Turn columns of a result into rows, given as (section, metric, column), without computing it again."""
    rows = [
        F.struct(
            F.lit(section).alias("section"),
            (F.lit(metric) if isinstance(metric, str) else metric).alias("metric"),
            F.col(column).cast("string").alias("value"),
        )
        for section, metric, column in metrics
    ]
    return one_row.select(F.inline(F.array(*rows)))


def quality_summary(
    transactions: DataFrame, products: DataFrame, demographics: DataFrame, stores: DataFrame
) -> DataFrame:
    """The main profiling results as one long ``section, metric, value`` table.

    All one-row transaction profiles, the transaction row count and the
    distinct trading stores come from a single aggregation over the
    transaction table; only the orphan and coverage checks, which need
    joins, scan it again.  Values are rendered as text (decimals with two
    places).
    """
    sections = {
        "transaction_nulls": transaction_null_columns(),
        "value_ranges": value_range_columns(),
        "discount_signs": discount_sign_columns(),
        "time_range": time_range_columns(),
    }
    extra = {"rows": _rows(), "stores": F.count_distinct(F.col("store_id"))}
    wide = transactions.agg(
        *[c.alias(f"{s}__{n}") for s, cols in sections.items() for n, c in cols.items()],
        *[c.alias(f"tx__{n}") for n, c in extra.items()],
    )
    profile = [(section, name, f"{section}__{name}") for section, columns in sections.items() for name in columns]
    profile.append(("table_inventory", "transaction_data.row_count", "tx__rows"))
    profile.append(("store_reconciliation", "distinct_transaction_stores", "tx__stores"))
    parts = [_as_metrics(wide, profile)]
    key_metrics = ["total_rows", "distinct_keys", "duplicate_key_rows"]
    parts.append(
        _as_metrics(
            key_uniqueness(products, demographics),
            [("key_uniqueness", F.concat("table_name", F.lit(f".{m}")), m) for m in key_metrics],
        )
    )
    for section, profiled in [
        ("orphan_product_rows", orphan_product_rows(transactions, products)),
        ("household_coverage", household_coverage(transactions, demographics)),
        ("hierarchy_cardinality", hierarchy_cardinality(products)),
    ]:
        parts.append(_as_metrics(profiled, [(section, c, c) for c in profiled.columns]))
    for name, df in [("product", products), ("hh_demographic", demographics), ("store_lookup", stores)]:
        counted = [("table_inventory", f"{name}.row_count", "rows")]
        if name == "store_lookup":
            counted.append(("store_reconciliation", "store_lookup_rows", "rows"))
        parts.append(_as_metrics(df.agg(_rows().alias("rows")), counted))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB oracles over the raw tables.

TRANSACTION_NULLS_SQL = "SELECT count(*) AS total_rows, " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS missing_{c}" for c in NULL_CHECKED
) + " FROM transaction_data"

_BLANK = "({c} IS NULL OR trim({c}, ' ') = '')"

PRODUCT_BLANKS_SQL = (
    "SELECT count(*) AS total_rows, CAST(count_if(product_id IS NULL) AS BIGINT) AS missing_product_id, "
    + ", ".join(f"CAST(count_if({_BLANK.format(c=c)}) AS BIGINT) AS blank_{c}" for c in PRODUCT_BLANK_CHECKED)
    + " FROM product"
)

HOUSEHOLD_BLANKS_SQL = (
    "SELECT count(*) AS total_rows, CAST(count_if(household_key IS NULL) AS BIGINT) AS missing_household_key, "
    + ", ".join(f"CAST(count_if({_BLANK.format(c=c)}) AS BIGINT) AS blank_{c}" for c in HOUSEHOLD_BLANK_CHECKED)
    + " FROM hh_demographic"
)

KEY_UNIQUENESS_SQL = """
SELECT 'product' AS table_name, count(*) AS total_rows, count(DISTINCT product_id) AS distinct_keys,
       count(*) - count(DISTINCT product_id) AS duplicate_key_rows FROM product
UNION ALL
SELECT 'hh_demographic', count(*), count(DISTINCT household_key), count(*) - count(DISTINCT household_key)
FROM hh_demographic
"""

DUPLICATE_PRODUCT_KEYS_SQL = """
SELECT product_id, count(*) AS row_count FROM product GROUP BY product_id HAVING count(*) > 1
ORDER BY row_count DESC, product_id ASC NULLS LAST LIMIT 50
"""

DUPLICATE_HOUSEHOLD_KEYS_SQL = """
SELECT household_key, count(*) AS row_count FROM hh_demographic GROUP BY household_key HAVING count(*) > 1
ORDER BY row_count DESC, household_key ASC NULLS LAST LIMIT 50
"""

DUPLICATE_TRANSACTION_ROWS_SQL = f"""
SELECT count(*) AS duplicated_row_patterns, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_duplicate_rows
FROM (SELECT count(*) AS n FROM transaction_data GROUP BY {', '.join(TRANSACTION_COLUMNS)} HAVING count(*) > 1)
"""

VALUE_RANGES_SQL = """
SELECT count(*) AS total_rows,
       CAST(count_if(quantity < 0) AS BIGINT) AS negative_quantity_rows,
       CAST(count_if(quantity = 0) AS BIGINT) AS zero_quantity_rows,
       CAST(count_if(quantity > 100) AS BIGINT) AS quantity_over_100_rows,
       CAST(count_if(sales_value < 0) AS BIGINT) AS negative_sales_rows,
       CAST(count_if(sales_value = 0) AS BIGINT) AS zero_sales_rows,
       CAST(count_if(sales_value > 500) AS BIGINT) AS sales_over_500_rows,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       min(sales_value) AS min_sales_value, max(sales_value) AS max_sales_value
FROM transaction_data
"""

UNUSUAL_LINES_SQL = f"""
SELECT {', '.join(UNUSUAL_COLUMNS)} FROM transaction_data
WHERE quantity <= 0 OR quantity > 100 OR sales_value <= 0 OR sales_value > 500
ORDER BY sales_value DESC NULLS FIRST, quantity DESC NULLS FIRST, household_key ASC NULLS LAST,
         basket_id ASC NULLS LAST, day ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST
LIMIT 100
"""

DISCOUNT_SIGNS_SQL = "SELECT count(*) AS total_rows, " + ", ".join(
    f"CAST(count_if({d} < 0) AS BIGINT) AS {d}_negative_rows, CAST(count_if({d} = 0) AS BIGINT) AS {d}_zero_rows, "
    f"CAST(count_if({d} > 0) AS BIGINT) AS {d}_positive_rows, min({d}) AS min_{d}, max({d}) AS max_{d}"
    for d in DISCOUNTS
) + " FROM transaction_data"

GROSS_VALUE_CHECK_SQL = """
SELECT count(*) AS total_rows, CAST(count_if(g < sales_value) AS BIGINT) AS gross_value_below_sales_rows,
       min(g) AS min_estimated_gross_value, max(g) AS max_estimated_gross_value
FROM (SELECT sales_value,
             CAST(sales_value + abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc) AS DECIMAL(15,2)) AS g
      FROM transaction_data)
"""

ORPHAN_PRODUCT_ROWS_SQL = """
SELECT count(*) AS orphan_product_rows FROM transaction_data t
WHERE t.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = t.product_id)
"""

ORPHAN_PRODUCT_KEYS_SQL = """
SELECT product_id, count(*) AS transaction_rows FROM transaction_data t
WHERE t.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = t.product_id)
GROUP BY product_id ORDER BY transaction_rows DESC, product_id ASC NULLS LAST LIMIT 50
"""

HOUSEHOLD_COVERAGE_SQL = """
WITH h AS (SELECT DISTINCT household_key FROM transaction_data WHERE household_key IS NOT NULL),
m AS (SELECT count(*) AS n FROM h WHERE household_key IN (SELECT household_key FROM hh_demographic))
SELECT (SELECT count(*) FROM h) AS distinct_transaction_households, m.n AS households_with_demographic_record,
       (SELECT count(*) FROM h) - m.n AS transaction_households_without_demographic_record
FROM m
"""

DEMOGRAPHIC_MATCH_ROWS_SQL = f"""
SELECT CASE WHEN d.household_key IS NULL THEN '{UNMATCHED}' ELSE '{MATCHED}' END AS demographic_match_status,
       count(*) AS transaction_rows
FROM transaction_data t LEFT JOIN hh_demographic d ON t.household_key = d.household_key
GROUP BY 1
"""

STORE_RECONCILIATION_SQL = """
SELECT 'distinct_transaction_stores' AS metric, count(DISTINCT store_id) AS value FROM transaction_data
UNION ALL SELECT 'store_lookup_rows', count(*) FROM store_lookup
"""

ORPHAN_STORE_KEYS_SQL = """
SELECT store_id, count(*) AS transaction_rows FROM transaction_data
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_lookup)
GROUP BY store_id ORDER BY transaction_rows DESC, store_id ASC LIMIT 50
"""

TIME_RANGE_SQL = """
SELECT min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS distinct_days,
       min(week_no) AS min_week_no, max(week_no) AS max_week_no, count(DISTINCT week_no) AS distinct_weeks
FROM transaction_data
"""

WEEK_DAY_SPANS_SQL = """
SELECT week_no, min(day) AS min_day, max(day) AS max_day, count(DISTINCT day) AS distinct_days_in_week,
       count(*) AS transaction_rows
FROM transaction_data GROUP BY week_no ORDER BY week_no ASC NULLS LAST LIMIT 20
"""

HIERARCHY_CARDINALITY_SQL = """
SELECT count(DISTINCT department) AS distinct_departments, count(DISTINCT commodity_desc) AS distinct_commodities,
       count(DISTINCT sub_commodity_desc) AS distinct_sub_commodities, count(DISTINCT brand) AS distinct_brands
FROM product
"""

PRODUCTS_PER_DEPARTMENT_SQL = "SELECT department, count(*) AS product_rows FROM product GROUP BY department"

RAW_DEPARTMENT_SALES_SQL = """
SELECT p.department, count(*) AS transaction_rows, CAST(sum(t.sales_value) AS DECIMAL(22,2)) AS total_sales
FROM transaction_data t JOIN product p ON t.product_id = p.product_id
GROUP BY p.department
"""

TABLE_INVENTORY_SQL = """
SELECT 'transaction_data' AS table_name, true AS is_present, 12 AS column_count, true AS schema_matches,
       (SELECT count(*) FROM transaction_data) AS row_count
UNION ALL SELECT 'product', true, 7, true, (SELECT count(*) FROM product)
UNION ALL SELECT 'hh_demographic', true, 8, true, (SELECT count(*) FROM hh_demographic)
UNION ALL SELECT 'store_lookup', true, 4, true, (SELECT count(*) FROM store_lookup)
"""


def _unpivot_sql(section: str, select_sql: str, prefix: str = "") -> str:
    return (
        f"SELECT '{section}' AS section, '{prefix}' || metric AS metric, value "
        f"FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({select_sql})) ON COLUMNS(*) INTO NAME metric VALUE value)"
    )


QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    [
        _unpivot_sql("transaction_nulls", TRANSACTION_NULLS_SQL),
        _unpivot_sql("value_ranges", VALUE_RANGES_SQL),
        _unpivot_sql("discount_signs", DISCOUNT_SIGNS_SQL),
        _unpivot_sql("time_range", TIME_RANGE_SQL),
        _unpivot_sql(
            "key_uniqueness",
            "SELECT total_rows, distinct_keys, duplicate_key_rows FROM (" + KEY_UNIQUENESS_SQL + ") WHERE table_name = 'product'",
            "product.",
        ),
        _unpivot_sql(
            "key_uniqueness",
            "SELECT total_rows, distinct_keys, duplicate_key_rows FROM (" + KEY_UNIQUENESS_SQL
            + ") WHERE table_name = 'hh_demographic'",
            "hh_demographic.",
        ),
        _unpivot_sql("orphan_product_rows", ORPHAN_PRODUCT_ROWS_SQL),
        _unpivot_sql("household_coverage", HOUSEHOLD_COVERAGE_SQL),
        _unpivot_sql("hierarchy_cardinality", HIERARCHY_CARDINALITY_SQL),
        "SELECT 'table_inventory', table_name || '.row_count', CAST(row_count AS VARCHAR) FROM (" + TABLE_INVENTORY_SQL + ")",
        "SELECT 'store_reconciliation', metric, CAST(value AS VARCHAR) FROM (" + STORE_RECONCILIATION_SQL + ")",
    ]
)



def store_lookup_quality(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store of the lookup or the lines, with its first quality issue.

    Issues, first match: 'missing from lookup', 'never trades', 'blank
    label', 'custom label' (anything but ``Store <id>``), else 'OK'.  Lines
    are counted per store before the join, so a busy store costs one row.
    """
    trading = (
        transactions.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(_rows().alias("transaction_rows"))
    )
    listed = stores.select("store_id", "store_label", F.lit(True).alias("_listed"))
    joined = trading.join(listed, "store_id", "full")
    label = F.trim(F.col("store_label"))
    rows = F.coalesce(F.col("transaction_rows"), F.lit(0)).cast(T.LongType())
    issue = (
        F.when(F.col("_listed").isNull(), F.lit("missing from lookup"))
        .when(rows == 0, F.lit("never trades"))
        .when(label.isNull() | (label == ""), F.lit("blank label"))
        .when(label != F.concat(F.lit("Store "), F.col("store_id").cast("string")), F.lit("custom label"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "store_id",
        F.col("_listed").isNotNull().alias("in_lookup"),
        rows.alias("transaction_rows"),
        "store_label",
        issue.alias("issue"),
    )


STORE_LOOKUP_QUALITY_SQL = """
WITH t AS (SELECT store_id, count(*) AS n FROM transaction_data WHERE store_id IS NOT NULL GROUP BY store_id),
j AS (SELECT coalesce(t.store_id, s.store_id) AS store_id, s.store_id IS NOT NULL AS in_lookup,
             coalesce(t.n, 0) AS transaction_rows, s.store_label
      FROM t FULL OUTER JOIN store_lookup s ON t.store_id = s.store_id)
SELECT store_id, in_lookup, transaction_rows, store_label,
       CASE WHEN NOT in_lookup THEN 'missing from lookup'
            WHEN transaction_rows = 0 THEN 'never trades'
            WHEN store_label IS NULL OR trim(store_label, ' ') = '' THEN 'blank label'
            WHEN trim(store_label, ' ') <> 'Store ' || CAST(store_id AS VARCHAR) THEN 'custom label'
            ELSE 'OK' END AS issue
FROM j
"""
