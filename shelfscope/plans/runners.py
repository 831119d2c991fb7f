"""Report jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw tables of ``data_dir`` (one Parquet table per raw
relation), composes the operators and returns the result lazily; nothing
is collected to the driver.  Jobs that write (loads, refreshes, publishing)
do so under the workspace of ``data_dir`` and return what they wrote.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import (
    affinity,
    analyses,
    approx,
    assortment,
    cohorts,
    corrections,
    labels,
    lookups,
    model,
    profiling,
    reports,
    summaries,
    trading,
    validation,
)
from shelfscope.plans import exports, join_ready, loading, nightly, publish, withdrawal
from shelfscope.plans.loading import Layout
from shelfscope.plans.star import Star, build_star
from shelfscope.sources import deliveries as dl
from shelfscope.sources.sinks import write_clustered
from shelfscope.sources.tables import RawTables, read_table, workspace_for


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """The raw tables of ``data_dir``, read lazily with their declared schemas."""
    return RawTables.load(spark, data_dir)


def star_of(spark: SparkSession, data_dir: str) -> Star:
    """The star model built from the raw tables of ``data_dir``."""
    return build_star(raw_tables(spark, data_dir))


# Profiles of the raw tables.

def transaction_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and NULL counts of the key and measure columns."""
    return profiling.transaction_nulls(raw_tables(spark, data_dir).transactions)


def product_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, NULL ids and NULL-or-blank hierarchy labels."""
    return profiling.product_blanks(raw_tables(spark, data_dir).products)


def household_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, NULL keys and NULL-or-blank demographic labels."""
    return profiling.household_blanks(raw_tables(spark, data_dir).demographics)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the product and household keys are from unique."""
    raw = raw_tables(spark, data_dir)
    return profiling.key_uniqueness(raw.products, raw.demographics)


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen on more than one row (NULL is one group), most repeated first."""
    return profiling.duplicate_keys(raw_tables(spark, data_dir).products, "product_id")


def duplicate_household_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen on more than one row (NULL is one group), most repeated first."""
    return profiling.duplicate_keys(raw_tables(spark, data_dir).demographics, "household_key")


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repeated row values and the surplus rows they make."""
    return profiling.duplicate_rows(raw_tables(spark, data_dir).transactions)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and outlying quantities and sales, with min and max."""
    return profiling.value_ranges(raw_tables(spark, data_dir).transactions)


def unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most extreme lines with non-positive or very large quantity or sales."""
    return profiling.unusual_lines(raw_tables(spark, data_dir).transactions)


def discount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign counts, min and max of the three raw discount columns."""
    return profiling.discount_signs(raw_tables(spark, data_dir).transactions)


def gross_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructed gross value against sales; gross is NULL if any input is."""
    return profiling.gross_value_check(raw_tables(spark, data_dir).transactions)


def orphan_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose product id is NULL or absent from the product table."""
    raw = raw_tables(spark, data_dir)
    return profiling.orphan_product_rows(raw.transactions, raw.products)


def orphan_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids sold but missing from the product table, by line count."""
    raw = raw_tables(spark, data_dir)
    return profiling.orphan_product_keys(raw.transactions, raw.products)


def household_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping households with and without a demographic record."""
    raw = raw_tables(spark, data_dir)
    return profiling.household_coverage(raw.transactions, raw.demographics)


def demographic_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines by match status against the raw, undeduplicated demographic table."""
    raw = raw_tables(spark, data_dir)
    return profiling.demographic_match_rows(raw.transactions, raw.demographics)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trading stores against rows of the store lookup."""
    raw = raw_tables(spark, data_dir)
    return profiling.store_reconciliation(raw.transactions, raw.stores)


def orphan_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading stores missing from the lookup, by line count; NULL stores excluded."""
    raw = raw_tables(spark, data_dir)
    return profiling.orphan_store_keys(raw.transactions, raw.stores)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and distinct count of days and weeks."""
    return profiling.time_range(raw_tables(spark, data_dir).transactions)


def week_day_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, distinct days and lines of the earliest ``n`` weeks."""
    return profiling.week_day_spans(raw_tables(spark, data_dir).transactions)


def hierarchy_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw departments, commodities, sub-commodities and brands."""
    return profiling.hierarchy_cardinality(raw_tables(spark, data_dir).products)


def products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows per raw department label, largest first."""
    return profiling.products_per_department(raw_tables(spark, data_dir).products)


def raw_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sales per raw department over the undeduplicated product table."""
    raw = raw_tables(spark, data_dir)
    return profiling.raw_department_sales(raw.transactions, raw.products)


def preview_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ``n`` rows of a table, for a person to eyeball."""
    return profiling.preview(raw_tables(spark, data_dir).transactions)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, column count, schema match and row count of each raw table."""
    return profiling.table_inventory(spark, data_dir)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main profiling results as one long ``section, metric, value`` table."""
    raw = raw_tables(spark, data_dir)
    return profiling.quality_summary(raw.transactions, raw.products, raw.demographics, raw.stores)


# The star model.

def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: every raw line with discounts, gross value, pressure, department, margin and quality flag."""
    return star_of(spark, data_dir).fact


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one cleaned row per non-NULL product id."""
    return model.dim_product(raw_tables(spark, data_dir).products)


def dim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic dimension: one cleaned row per non-NULL household key."""
    return model.dim_demographics(raw_tables(spark, data_dir).demographics)


def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopping household, with demographics or 'UNKNOWN', and its match status."""
    raw = raw_tables(spark, data_dir)
    return model.dim_household(raw.transactions, raw.demographics)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: trimmed labels and notes, with defaults for blanks."""
    raw = raw_tables(spark, data_dir)
    return model.dim_store(lookups.store_lookup_refresh(raw.transactions, raw.stores))


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail calendar: each observed non-NULL (day, week) pair."""
    return model.dim_calendar(raw_tables(spark, data_dir).transactions)


# Summaries and KPIs.

def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten measures per cleaned department (NULL merged into 'UNKNOWN')."""
    return summaries.department_performance(star_of(spark, data_dir).fact)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per sold product with its attributes and a promotion-risk flag."""
    star = star_of(spark, data_dir)
    return summaries.product_performance(star.fact, star.products)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight measures per retail week; the NULL week is one row."""
    return summaries.weekly_sales(star_of(spark, data_dir).fact)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopping household: demographics, match status, measures and value band."""
    star = star_of(spark, data_dir)
    return summaries.customer_summary(star.fact, star.households)


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and flagged rows of the fact and the four dimensions."""
    s = star_of(spark, data_dir)
    return summaries.quality_overview(s.fact, s.products, s.households, s.stores, s.calendar)


def kpi_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty headline KPIs over the whole fact, in one row."""
    return summaries.kpi_baseline(star_of(spark, data_dir).fact)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary row: seven of the headline KPIs."""
    return summaries.executive_kpis(star_of(spark, data_dir).fact)


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` departments with the highest sales; ties by department."""
    return summaries.top_departments(department_performance(spark, data_dir))


def first_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` earliest weeks, the NULL week last."""
    return summaries.first_weeks(weekly_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` products with the highest sales; ties by id, NULL id last."""
    return summaries.top_products(product_performance(spark, data_dir))


def top_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` households with the highest sales; ties by household key."""
    return summaries.top_households(customer_summary(spark, data_dir))


# Model checks.

def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against fact rows; 'PASS' when building the fact lost or added none."""
    raw = raw_tables(spark, data_dir)
    return validation.reconcile_fact_rows(raw.transactions, build_star(raw).fact)


def rows_without_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines without a margin rate (0 on a fact built with the fallback rate)."""
    return validation.rows_without_margin(star_of(spark, data_dir).fact)


def margin_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin table's constraints: unique, non-NULL department; rate and basis present; rate
    in [0, 1].
    """
    return lookups.margin_constraint_violations(lookups.margin_assumptions(raw_tables(spark, data_dir).products))


def margin_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lowest and highest rate of the margin table."""
    return validation.margin_rate_summary(lookups.margin_assumptions(raw_tables(spark, data_dir).products))


def margin_rate_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department's rate, confidence and basis, by department."""
    return validation.margin_rate_listing(lookups.margin_assumptions(raw_tables(spark, data_dir).products))


# Jobs that write into the workspace of the data folder.

def layout_of(spark: SparkSession, data_dir: str) -> Layout:
    """Table locations in the workspace of ``data_dir``."""
    return Layout(workspace_for(spark, data_dir))


def deliveries_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines of ``data_dir``."""
    return read_table(spark, data_dir, "csv_deliveries")


def load_transaction_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows of accepted files of one kind to the raw layer; return them."""
    return loading.load_files(deliveries_of(spark, data_dir), dl.TRANSACTIONS, layout_of(spark, data_dir))


def load_product_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows of accepted files of one kind to the raw layer; return them."""
    return loading.load_files(deliveries_of(spark, data_dir), dl.PRODUCTS, layout_of(spark, data_dir))


def quarantine_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every good line, quarantine every bad one; return the quarantined lines."""
    return loading.quarantine_and_load(deliveries_of(spark, data_dir), layout_of(spark, data_dir))


def incremental_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files not yet in the ledger, once each, and return the ledger."""
    return loading.ingest_new_files(deliveries_of(spark, data_dir), dl.TRANSACTIONS, layout_of(spark, data_dir))


def upsert_product_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table with delivered products corrected or added, written as the new product master."""
    products = read_table(spark, data_dir, "product")
    return loading.upsert_products(deliveries_of(spark, data_dir), products, layout_of(spark, data_dir))


def store_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing trading stores to the written lookup and return it."""
    raw = raw_tables(spark, data_dir)
    return loading.refresh_store_lookup(raw.transactions, raw.stores, layout_of(spark, data_dir))


def margin_assumptions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the margin assumption table after checking its constraints."""
    return loading.rebuild_margins(raw_tables(spark, data_dir).products, layout_of(spark, data_dir))


def publish_analytics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and publish the ten analytics relations; return them by name."""
    relations = publish.publish_analytics(raw_tables(spark, data_dir), layout_of(spark, data_dir))
    return publish.relation_counts(relations)


def build_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw, reference and analytics layers under names that last; list their columns and descriptions."""
    return publish.build_layers(raw_tables(spark, data_dir), layout_of(spark, data_dir))


def write_join_ready_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines, products and demographics by their join keys; report on the stored tables."""
    return join_ready.write_join_ready(raw_tables(spark, data_dir), layout_of(spark, data_dir))


def nightly_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all delivered lines, rebuild and publish everything, and compare department sales before and after."""
    return nightly.nightly_run(raw_tables(spark, data_dir), deliveries_of(spark, data_dir), layout_of(spark, data_dir))


def withdraw_delivery_file(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Take delivered transaction files (the last one by default) back out of the raw layer and all reports."""
    return withdrawal.withdraw_files(raw_tables(spark, data_dir), deliveries_of(spark, data_dir), layout_of(spark, data_dir), names)


def export_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report model as CSV files for BI tools and check what can be read back."""
    return exports.export_report_model(raw_tables(spark, data_dir), layout_of(spark, data_dir))


def product_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard label of every department, brand and commodity label, published as a reference table."""
    found = labels.product_label_mapping(read_table(spark, data_dir, "product"))
    return publish.publish_report("product_labels", found, layout_of(spark, data_dir), layer="ref")


def reconcile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty KPIs through the published model against the baseline from raw tables."""
    return publish.reconcile_published_kpis(raw_tables(spark, data_dir), layout_of(spark, data_dir))


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact grouped by week and sorted by store and product; return it as written."""
    raw = raw_tables(spark, data_dir)
    lines = model.lines_with_rates(raw.transactions, model.dim_product(raw.products))
    return write_clustered(lines, layout_of(spark, data_dir).analytics("fact_sales_clustered"), complete=model.fact_of)


# Report pages.

def measures_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures by department and retail year for households with demographics."""
    return reports.measures_by_department_year(star_of(spark, data_dir))


def report_measure_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures at every combination of department, store and retail year, published as a table."""
    found = reports.report_measure_levels(star_of(spark, data_dir))
    return publish.publish_report("report_measure_levels", found, layout_of(spark, data_dir))


def sales_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and margin per product-hierarchy group, with shares of the parent and of all sales."""
    return reports.sales_contribution(star_of(spark, data_dir))


def brand_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, margin, baskets and share of all sales per product brand."""
    return reports.brand_contribution(star_of(spark, data_dir))


def manufacturer_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, margin, baskets and share of all sales per manufacturer."""
    return reports.manufacturer_contribution(star_of(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: sales, baskets, basket value, share of all store sales and rank."""
    return reports.store_performance(star_of(spark, data_dir))


def time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures by calendar columns (retail year and week by default; add ``store_id`` for stores)."""
    return reports.time_performance(star_of(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, baskets and basket value by retail weekday."""
    return reports.weekday_sales(star_of(spark, data_dir))


def daypart_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and baskets by hour of the day (HHMM time divided by 100), optionally per store."""
    return reports.daypart_sales(star_of(spark, data_dir).fact)


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount by kind, pressure and share of discounted lines per group (department by default)."""
    return reports.discount_analysis(star_of(spark, data_dir).fact)


def promotion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products that product performance marks for discount-pressure review."""
    return reports.promotion_review(product_performance(spark, data_dir))


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household measures and demographic coverage by household dimension columns."""
    return reports.household_segments(star_of(spark, data_dir))


def household_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households, sales, spend and baskets per household for each value band."""
    star = star_of(spark, data_dir)
    return reports.household_value_bands(star.fact, summaries.customer_summary(star.fact, star.households))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, flagged lines and their share, pass rate and demographic coverage, optionally per group."""
    return reports.quality_scorecard(star_of(spark, data_dir))


def store_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading measures for every (store, week), NULLs as their own groups."""
    return reports.store_week_sales(star_of(spark, data_dir).fact)


def department_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly department sales with the previous week's sales and the change."""
    return reports.department_week_trend(star_of(spark, data_dir).fact)


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket: lines, units, distinct products, sales and discount."""
    return reports.basket_summary(star_of(spark, data_dir).fact)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: buying households, those buying again in a later basket, and the rate."""
    return reports.repeat_purchase_rate(star_of(spark, data_dir).fact)


def year_over_year_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department sales in retail years 1 and 2 and the growth between them."""
    return reports.year_over_year_department(star_of(spark, data_dir))


def household_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's sales per department and that department's share of its spend."""
    return reports.household_department_share(star_of(spark, data_dir).fact)


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days recorded against more than one week."""
    return reports.calendar_conflicts(raw_tables(spark, data_dir).transactions)


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales and units per row quality flag."""
    return reports.flag_breakdown(star_of(spark, data_dir).fact)


# Estimates and open-ended analyses.

def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct households, baskets, products and stores (NULLs ignored)."""
    return approx.approx_distinct_kpis(raw_tables(spark, data_dir).transactions)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per department."""
    return approx.approx_sales_quantiles(star_of(spark, data_dir).fact)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts."""
    return approx.heavy_hitter_products(raw_tables(spark, data_dir).transactions)


def household_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural household segments: k-means over standardized features."""
    return analyses.household_segment_clusters(star_of(spark, data_dir).fact)


def product_size_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack size text into pack count, quantity, unit and base quantity."""
    return analyses.product_size_normalization(model.dim_product(raw_tables(spark, data_dir).products))


def promotion_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weekly sales before, during and after promotions, and the lift."""
    return analyses.promotion_before_after(star_of(spark, data_dir).fact)


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per base unit (ounce, millilitre or item) per commodity."""
    star = star_of(spark, data_dir)
    return analyses.unit_price_comparison(star.fact, star.products)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets by line-count band and spend band, with their sales and share of baskets."""
    return reports.basket_size_distribution(star_of(spark, data_dir).fact)


def household_purchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: visit days, first and last, median gap between visits, days since the last."""
    return reports.household_purchase_cycle(raw_tables(spark, data_dir).transactions)


def store_lookup_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store of the lookup or the lines, with its first quality issue."""
    raw = raw_tables(spark, data_dir)
    return profiling.store_lookup_quality(raw.transactions, raw.stores)


def department_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and department: sales and share of the household's spend in years 1 and 2."""
    return reports.department_mix_shift(star_of(spark, data_dir))


def store_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, baskets and basket value per store and hour of the day (the staffing view)."""
    return reports.store_hour_sales(star_of(spark, data_dir).fact)


def household_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per shopping household, each scored 1 to 5 by quintile."""
    return analyses.household_rfm_scores(star_of(spark, data_dir).fact)


def household_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households of each first-visit period that still shop in later periods, and their spend."""
    return cohorts.household_retention(raw_tables(spark, data_dir).transactions)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by sales, split into the few that carry most of them and the long tail."""
    return assortment.product_abc_classes(raw_tables(spark, data_dir).transactions)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought in the same basket, and how far that exceeds chance."""
    return affinity.product_affinity(read_table(spark, data_dir, "transaction_data"))


def household_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products per household that it never bought but that go with what it buys."""
    return affinity.household_product_offers(read_table(spark, data_dir, "transaction_data"))


def product_correction_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past sales that delivered product corrections would move between departments, before they are merged."""
    raw = raw_tables(spark, data_dir)
    delivered = dl.good_rows(dl.parsed_kind(deliveries_of(spark, data_dir), dl.PRODUCTS), dl.PRODUCTS)
    return corrections.product_correction_review(raw.transactions, raw.products, loading.merge_products(raw.products, delivered))


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's second retail year against its first, over the weeks that it traded in both."""
    return trading.like_for_like_sales(read_table(spark, data_dir, "transaction_data"))


def store_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks without a line between weeks in which a store traded."""
    return trading.store_trading_gaps(read_table(spark, data_dir, "transaction_data"))


#: Rates tried out when none are given.
EXAMPLE_RATES = [("GROCERY", Decimal("0.3000")), ("FLORAL", Decimal("0.5000"))]


def edited_margin_rates(
    spark: SparkSession, data_dir: str, edits: list[tuple[str, Decimal | None]] = EXAMPLE_RATES
) -> DataFrame:
    """Estimated margin per department before and after an analyst edits the margin table."""
    raw, layout = raw_tables(spark, data_dir), Layout(workspace_for(spark, data_dir))
    margins = loading.rebuild_margins(raw.products, layout)
    edited = loading.edit_margins(margins, edits, layout)
    return model.margin_changes(raw.transactions, model.dim_product(raw.products), margins, edited)
