"""Load jobs: delivered CSV files into the raw layer, and reference tables.

The raw layer keeps one Parquet table per kind of row, partitioned by
``load_id``.  A plain load appends a fresh batch (loading the same files
twice appends them twice, as a raw layer without keys must).  The
incremental ingest instead gives each file its own deterministic batch and
records finished files in a ledger, so reruns and restarts after a stop
neither skip nor repeat a file.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators import lookups
from shelfscope.sources import deliveries as dl
from shelfscope.sources.schemas import STORE_LOOKUP_SCHEMA
from shelfscope.sources.sinks import append_batch, current_version, overwrite_partitions, path_exists, write_version
from shelfscope.sources.tables import materialize

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Table locations inside one workspace."""

    root: str

    def raw(self, name: str) -> str:
        """A table of the raw layer. Each way of loading deliveries fills tables of its own: the incremental
        ingest ``<kind>``, plain loads ``<kind>_whole_files``, the quarantine load ``<kind>_good_lines``."""
        return f"{self.root}/raw/{name}"

    def ref(self, name: str) -> str:
        return f"{self.root}/ref/{name}"

    def analytics(self, name: str) -> str:
        return f"{self.root}/analytics/{name}"

    @property
    def refused_files(self) -> str:
        return f"{self.root}/raw/refused_files"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/delivery_lines"

    def ledger(self, kind: dl.DeliveryKind) -> str:
        return f"{self.root}/ledger/{kind.name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/streaming/{name}"


def load_files(deliveries: DataFrame, kind: dl.DeliveryKind, layout: Layout) -> DataFrame:
    """Append rows of accepted files of one kind to the raw layer; return them.

    Files holding any bad line are refused whole and recorded in the refused
    files table.
    """
    parsed = materialize(dl.parsed_kind(deliveries, kind))
    accepted = dl.accepted_rows(parsed, kind)
    refused = dl.refused_files(parsed).withColumn("kind", F.lit(kind.name))
    refused.write.mode("append").parquet(layout.refused_files)
    _, batch = append_batch(accepted, layout.raw(f"{kind.name}_whole_files"))
    return batch


def quarantine_and_load(deliveries: DataFrame, layout: Layout) -> DataFrame:
    """Load every good line, quarantine every bad one; return the quarantined lines.

    Unlike :func:`load_files`, one bad line no longer blocks its file.  Each
    kind of file is parsed once; the parsed lines are checkpointed and both
    outputs are written from them.
    """
    bad = None
    for kind in dl.KINDS:
        parsed = materialize(dl.parsed_kind(deliveries, kind))
        append_batch(dl.good_rows(parsed, kind), layout.raw(f"{kind.name}_good_lines"))
        lines = parsed.where(F.col("is_bad")).select("file_name", "line_no", "line")
        bad = lines if bad is None else bad.unionByName(lines)
    _, written = append_batch(bad, layout.quarantine)
    return written.select("file_name", "line_no", "line")


def file_batch(file_name: Column) -> Column:
    """Deterministic batch id of one delivered file."""
    return F.concat(F.lit("file-"), F.sha2(file_name, 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger, one row per finished file."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return rows.groupBy("file_name").agg(
        F.first("status").alias("status"),
        F.first("data_lines").alias("data_lines"),
        F.first("loaded_rows").alias("loaded_rows"),
    )


def ingest_new_files(deliveries: DataFrame, kind: dl.DeliveryKind, layout: Layout) -> DataFrame:
    """Load files not yet in the ledger, once each, and return the ledger.

    Each pending file is judged whole (a bad line refuses it); accepted
    files overwrite their own batch folder in the raw table, so a rerun
    after a stop rewrites the same rows instead of adding them again.  Only
    then is the file recorded in the ledger, and recorded files are never
    read again.
    """
    spark = deliveries.sparkSession
    ledger_path = layout.ledger(kind)
    done = read_ledger(spark, ledger_path).select("file_name")
    of_kind = deliveries.where(F.col("file_name").startswith(kind.prefix))
    pending = of_kind.join(done, "file_name", "left_anti")
    files = pending.select("file_name").distinct()
    parsed = materialize(dl.parse_lines(dl.data_lines(pending), kind.schema))
    stats = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("is_bad")).alias("bad_lines")
    )
    file_status = materialize(
        files.join(stats, "file_name", "left").select(
            "file_name",
            F.when(F.coalesce(F.col("bad_lines"), F.lit(0)) == 0, F.lit("LOADED")).otherwise(F.lit("REFUSED")).alias("status"),
            F.coalesce(F.col("data_lines"), F.lit(0)).cast(T.LongType()).alias("data_lines"),
        )
    )
    loaded_files = file_status.where(F.col("status") == "LOADED").select("file_name")
    rows = parsed.join(loaded_files, "file_name", "left_semi").select(
        *[f.name for f in kind.schema.fields], "file_name", "line_no"
    )
    overwrite_partitions(rows.withColumn("load_id", file_batch(F.col("file_name"))), layout.raw(kind.name), "load_id")
    entries = file_status.select(
        "file_name",
        "status",
        "data_lines",
        F.when(F.col("status") == "LOADED", F.col("data_lines")).otherwise(F.lit(0)).cast(T.LongType()).alias("loaded_rows"),
    )
    entries.write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path)


def upsert_products(deliveries: DataFrame, base_products: DataFrame, layout: Layout) -> DataFrame:
    """Merge delivered product lines into the product master and write it.

    Among good delivered lines with an id, the greatest (file, line) wins per
    id and replaces every existing row of that id; other rows, NULL ids and
    repeats included, stay unchanged.  Bad delivered lines go to the
    quarantine.  The merge is idempotent, so the master may be rebuilt from
    its own previous version.
    """
    parsed = dl.parsed_kind(deliveries, dl.PRODUCTS)
    bad = parsed.where(F.col("is_bad")).select("file_name", "line_no", "line")
    append_batch(bad, layout.quarantine)
    merged = merge_products(base_products, dl.good_rows(parsed, dl.PRODUCTS))
    return write_version(merged, layout.raw("product_master"))


def merge_products(base_products: DataFrame, delivered: DataFrame) -> DataFrame:
    """The product master with delivered ids replaced by their latest delivered line."""
    product_columns = list(base_products.columns)
    latest = Window.partitionBy("product_id").orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    winners = (
        delivered.where(F.col("product_id").isNotNull())
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select(*product_columns)
    )
    kept = base_products.join(winners.select("product_id"), "product_id", "left_anti")
    return kept.select(*product_columns).unionByName(winners)


def current_products(spark: SparkSession, raw_products: DataFrame, layout: Layout) -> DataFrame:
    """The written product master, or the raw product table before the first merge."""
    written = current_version(spark, layout.raw("product_master"))
    return spark.read.schema(raw_products.schema).parquet(written) if written else raw_products


def refresh_store_lookup(transactions: DataFrame, seed_lookup: DataFrame, layout: Layout) -> DataFrame:
    """Append missing trading stores to the written lookup and return it.

    The given lookup always keeps its rows as they are; stores that earlier
    runs added stay too, so a rerun adds nothing.
    """
    spark = transactions.sparkSession
    path = layout.ref("store_lookup")
    current = seed_lookup.select(*[f.name for f in STORE_LOOKUP_SCHEMA.fields])
    written = current_version(spark, path)
    if written:
        earlier = spark.read.schema(STORE_LOOKUP_SCHEMA).parquet(written)
        current = current.unionByName(earlier.join(current.select("store_id"), "store_id", "left_anti"))
    additions = lookups.new_store_rows(transactions, current)
    refreshed = materialize(current.unionByName(additions))
    violations = lookups.constraint_violations(refreshed, "store_id", {"store_id_not_null": "store_id"}, {})
    if violations.where(F.col("violating_rows") > 0).limit(1).count() > 0:
        raise lookups.ConstraintViolation("the refreshed store lookup would repeat or lack store ids")
    return write_version(refreshed, path)


def rebuild_margins(products: DataFrame, layout: Layout) -> DataFrame:
    """Replace the margin assumption table after checking its constraints."""
    margins = materialize(lookups.margin_assumptions(products))
    violations = lookups.margin_constraint_violations(margins).where(F.col("violating_rows") > 0)
    if violations.limit(1).count() > 0:
        raise lookups.ConstraintViolation("margin assumptions break their constraints; table not written")
    return write_version(margins, layout.ref("margin_assumptions"))


def edit_margins(margins: DataFrame, edits: list[tuple[str, Decimal | None]], layout: Layout) -> DataFrame:
    """Write the margin table with an analyst's rates per department and return it.

    The last edit of a department wins; one that names no department of the table changes nothing.  If any
    rate is missing or outside 0 to 1 the edits are refused, and the table is written as it was.
    """
    if any(rate is None or not 0 <= rate <= 1 for _, rate in edits):
        edits = []
    new_rates = margins.sparkSession.createDataFrame(list(dict(edits).items()), "department string, new_rate decimal(5,4)")
    rate = F.coalesce("new_rate", "estimated_margin_rate").alias("estimated_margin_rate")
    edited = margins.join(new_rates, "department", "left").select(
        *[rate if c == "estimated_margin_rate" else c for c in margins.columns]
    )
    return write_version(edited, layout.ref("edited_margin_assumptions"))
