"""The star model as one object, and measures under any grouping and filter.

``Star`` holds the fact, the four dimensions and the margin table.  Building
it is lazy.

``measures`` evaluates any of the named report measures over the fact,
grouped by fact or dimension columns and restricted by dimension filters.
Filters flow from a dimension to the fact (a semi join), never the reverse;
only the dimensions a request names are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import NEEDS_MATCH_STATUS, aggregate_measures
from shelfscope.operators import lookups, model
from shelfscope.sources.tables import RawTables


# Join keys of each dimension.
DIM_KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "households": ["household_key"],
    "stores": ["store_id"],
    "calendar": ["day", "week_no"],
}


class Star:
    """The fact, the four dimensions and the margin table of one model.

    Parts are given as DataFrames or as functions that build them; a part
    is built the first time it is used, so a report touching only the fact
    never plans the dimensions it does not join.
    """

    PARTS = ("fact", "products", "households", "stores", "calendar", "margins")

    def __init__(
        self, product_lines: Callable[[Sequence[str]], DataFrame] | None = None, **parts: DataFrame | Callable[[], DataFrame]
    ):
        unknown = set(parts) - set(self.PARTS)
        if unknown:
            raise ValueError(f"unknown star parts: {sorted(unknown)}")
        self._parts = dict(parts)
        self._product_lines = product_lines

    def lines_with_products(self, attributes: Sequence[str]) -> DataFrame:
        """Fact lines with columns of their product; NULL for a product missing from the dimension.

        Lines meet the products in one join, also where the fact is computed
        on the way.  After it they are grouped by something else, so Spark is
        free to split the lines of a very popular product among tasks.
        """
        if self._product_lines:
            return self._product_lines(attributes)
        columns = [c for c in attributes if c not in self.fact.columns]
        return self.fact.join(self.products.select("product_id", *columns), "product_id", "left")

    def __getattr__(self, name: str) -> DataFrame:
        parts = self.__dict__.get("_parts", {})
        if name not in parts:
            raise AttributeError(name)
        part = parts[name]
        if not isinstance(part, DataFrame):
            part = part()
            parts[name] = part
        return part

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changes: DataFrame | Callable[[], DataFrame]) -> "Star":
        lines = None if {"fact", "products"} & changes.keys() else self._product_lines
        return Star(product_lines=lines, **{**self._parts, **changes})


def build_star(raw: RawTables, store_lookup: DataFrame | None = None, margins: DataFrame | None = None) -> Star:
    """Build the star from raw tables.

    ``store_lookup`` is the refreshed lookup (by default the raw lookup plus
    the missing trading stores); ``margins`` defaults to the rule-based
    margin table derived from the products, whose rates the fact then takes
    from the rules directly.
    """
    products_dim = model.dim_product(raw.products)
    if margins is None:
        fact = model.fact_sales(raw.transactions, products_dim)
        margin_table: DataFrame | Callable[[], DataFrame] = lambda: lookups.margin_assumptions(raw.products)
    else:
        fact = model.fact_sales(raw.transactions, products_dim, margins)
        margin_table = margins

    def stores() -> DataFrame:
        lookup = store_lookup if store_lookup is not None else lookups.store_lookup_refresh(raw.transactions, raw.stores)
        return model.dim_store(lookup)

    return Star(
        product_lines=lambda attributes: model.fact_sales(raw.transactions, products_dim, margins, attributes),
        fact=fact,
        products=products_dim,
        households=lambda: model.dim_household(raw.transactions, raw.demographics),
        stores=stores,
        calendar=lambda: model.dim_calendar(raw.transactions),
        margins=margin_table,
    )


def _owner(star: Star, column: str) -> str | None:
    if column in star.fact.columns:
        return None
    for name in DIM_KEYS:
        if column in star.dimension(name).columns:
            return name
    raise ValueError(f"no fact or dimension column named {column!r}")


def lines_for(
    star: Star,
    by: Sequence[str] = (),
    filters: Mapping[str, Column] | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Fact lines restricted by dimension filters, with the dimension columns asked for.

    ``filters`` maps a dimension name to a condition on its columns; lines
    whose dimension row fails it (or that have none) drop out.  Columns named
    in ``by`` or ``extra`` that the fact lacks are joined from their dimension.
    """
    lines = star.fact
    calendar_needed = "calendar" in (filters or {}) or any(
        _owner(star, c) == "calendar" for c in [*by, *extra]
    )
    if calendar_needed:
        lines = with_calendar(lines)
    for dim, cond in (filters or {}).items():
        if dim == "calendar":
            lines = lines.where(cond)
            continue
        keys = DIM_KEYS[dim]
        allowed = star.dimension(dim).where(cond).select(*keys)
        lines = lines.join(allowed, keys, "left_semi")
    wanted: dict[str, list[str]] = {}
    for column in [*by, *extra]:
        owner = _owner(star, column)
        if owner not in (None, "calendar") and column not in wanted.setdefault(owner, []):
            wanted[owner].append(column)
    for dim, columns in wanted.items():
        keys = DIM_KEYS[dim]
        lines = lines.join(star.dimension(dim).select(*keys, *columns), keys, "left")
    return lines


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add the calendar columns of each line's (day, week) pair.

    The calendar holds every observed non-NULL pair and its columns are a
    function of the pair, so they are computed on the line instead of joined:
    the same values, without shuffling the fact.  Lines with a NULL day or
    week get NULLs, as a left join would give them.
    """
    day, week = F.col("day"), F.col("week_no")
    known = day.isNotNull() & week.isNotNull()
    return lines.withColumns(
        {name: F.when(known, c) for name, c in _calendar_items(day, week)}
    )


def _calendar_items(day: Column, week: Column) -> list[tuple[str, Column]]:
    names = ["day_label", "week_label", "retail_day_of_week", "retail_year", "retail_week_in_year"]
    return list(zip(names, model.calendar_columns(day, week)))


def measures(
    star: Star,
    names: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Column] | None = None,
    null_as_zero: bool = False,
) -> DataFrame:
    """Named measures over the fact, grouped by ``by`` and restricted by ``filters``.

    Every distinct count and ratio is computed from the lines of each group.
    Ungrouped, the result is one row equal to the baseline KPIs.
    """
    extra = ["demographic_match_status"] if NEEDS_MATCH_STATUS.intersection(names) else []
    lines = lines_for(star, by, filters, extra)
    return aggregate_measures(lines, names, by, null_as_zero=null_as_zero)
