"""Reading the raw tables of a data folder and locating the job workspace.

A data folder holds one Parquet table per raw relation
(``<folder>/<name>.parquet``).  Tables are read with their declared schema,
so a scan only ever reads the columns a query asks for and filters reach
the Parquet reader.

The workspace is where jobs write what they produce: the raw layer they
append to, reference tables, the published analytics layer, ledgers,
quarantines and streaming checkpoints.  It lives under the session's
warehouse folder (shared storage on a cluster) unless the session names
one with ``shelfscope.workspace.dir``; each data folder gets its own
subfolder so that jobs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.schemas import RAW_SCHEMAS

WORKSPACE_CONF = "shelfscope.workspace.dir"


def table_path(data_dir: str, name: str) -> str:
    """Path of raw table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The raw relations of one data folder, read lazily."""

    transactions: DataFrame
    products: DataFrame
    demographics: DataFrame
    stores: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            transactions=read_table(spark, data_dir, "transaction_data"),
            products=read_table(spark, data_dir, "product"),
            demographics=read_table(spark, data_dir, "hh_demographic"),
            stores=read_table(spark, data_dir, "store_lookup"),
        )


def workspace_root(spark: SparkSession) -> str:
    """The folder under which jobs keep their outputs.

    In order: the session's ``shelfscope.workspace.dir``; a folder inside the
    shared folder the cluster names in ``spark.checkpoint.dir``; a folder
    inside the warehouse.  All three are stable across applications, so
    ledgers and streaming progress survive a restart of the whole job.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        base = shared if shared else spark.conf.get("spark.sql.warehouse.dir")
        root = base.rstrip("/") + "/shelfscope"
    return root.rstrip("/")


def workspace_for(spark: SparkSession, data_dir: str) -> str:
    """The workspace of jobs run over ``data_dir``.

    The subfolder name joins the folder's base name with a hash of its full
    path, so two inputs never share tables, ledgers or checkpoints.  A URI
    is a full path already; only a plain path depends on the current folder.
    """
    full = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(full.encode()).hexdigest()[:10]
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{workspace_root(spark)}/{base}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used
    as is; only when the session has none is a folder inside the workspace
    registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint.

    The rows are written to the shared checkpoint folder, so a lost executor
    re-reads them instead of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
