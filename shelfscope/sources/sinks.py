"""Writing tables: appends, replacements and the clustered fact layout.

Every write goes to Parquet under a folder the caller names (normally the
workspace of a data folder).  Tables that carry state from run to run are
written as versions: a new one counts only when complete, so a stopped write
loses no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.tables import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_batch(df: DataFrame, table: str, batch_column: str = "load_id") -> tuple[str, DataFrame]:
    """Append ``df`` to ``table`` as a new batch folder; return (batch id, the batch as read back)."""
    spark = df.sparkSession
    batch = uuid.uuid4().hex
    df.withColumn(batch_column, F.lit(batch)).write.mode("append").partitionBy(batch_column).parquet(table)
    folder = f"{table}/{batch_column}={batch}"
    if not path_exists(spark, folder):
        return batch, spark.createDataFrame([], df.schema)
    return batch, spark.read.schema(df.schema).parquet(folder)


def overwrite_partitions(df: DataFrame, table: str, partition_by: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` holds rows for.

    Rewriting a partition with the same rows is a no-op in effect, which is
    what makes reruns after a stop safe.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(table)
    )


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table``, which can be computed anew at any time, with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the latest complete version of a versioned table, or None before the first.

    A version counts once Spark has marked its write as finished, so what a
    stopped write leaves behind is never read.
    """
    if not path_exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((entry.getPath().getName() for entry in fs.listStatus(hpath)), reverse=True)
    return next((f"{table}/{name}" for name in names if path_exists(spark, f"{table}/{name}/_SUCCESS")), None)


def next_version(spark: SparkSession, table: str) -> str:
    """A new folder for the next version of a versioned table; it counts once a write to it is complete."""
    latest = current_version(spark, table)
    number = int(latest.rsplit("/", 1)[1].split("-")[0]) + 1 if latest else 1
    return f"{table}/{number:08d}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the new version of a table that holds state, and read it back.

    Earlier versions stay as they are: ``df`` may be computed from them, and
    they remain current if this write is stopped.
    """
    folder = next_version(df.sparkSession, table)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows that one task sorts and writes at most, on average: they stay in memory, however large the table.
ROWS_PER_TASK = 1_000_000


def write_clustered(
    df: DataFrame,
    table: str,
    cluster_by: str = "week_no",
    sort_by: tuple[str, ...] = ("store_id", "product_id"),
    partitions: int | None = None,
    complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Write ``df`` grouped into one folder per ``cluster_by`` value, sorted by ``sort_by``.

    Rows are range-partitioned on the full sort key, so a week or store that
    holds a large share of the lines is spread over several tasks instead of
    one, and each file is sorted by store and product.  There are as many
    tasks as the session shuffles to, or more if the rows need them to be
    sorted in memory.  Readers filtering on
    the week prune folders; filters on store or product skip row groups by
    their statistics.  No row is changed, dropped or added.

    ``complete`` adds columns that follow from those of the same row.  It is
    applied to the sorted rows, so these columns are not shuffled and sorted.
    """
    keys = [cluster_by, *sort_by]
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_TASK + 1)
    laid_out = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys]).sortWithinPartitions(*keys)
    rows = complete(laid_out)
    rows.write.mode("overwrite").partitionBy(cluster_by).parquet(table)
    return df.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)


def write_layer(
    df: DataFrame,
    layer: str,
    name: str,
    location: str,
    mode: str = "append",
    comment: str | None = None,
    violations: DataFrame | None = None,
) -> DataFrame:
    """Store ``df`` as table ``layer.name`` at ``location`` and return the table.

    The layer (a catalog namespace such as ``raw``, ``ref`` or
    ``analytics``) and the table are created when absent.  Raw loads append;
    reference tables are replaced with ``mode='overwrite'``.  When
    ``violations`` (rows of ``constraint, violating_rows``) reports any
    violating row, nothing is written.
    """
    spark = df.sparkSession
    if violations is not None and violations.where(F.col("violating_rows") > 0).limit(1).count() > 0:
        raise ValueError(f"{layer}.{name} breaks its constraints; nothing written")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
    table = f"{layer}.{name}"
    source = materialize(df) if mode == "overwrite" else df
    source.write.mode(mode).option("path", location).saveAsTable(table)
    if comment:
        escaped = comment.replace("'", "''")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{escaped}')")
    return spark.table(table)
