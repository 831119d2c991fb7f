"""A Spark session configured for the retail jobs.

On a cluster the session comes from the platform; this helper sets the
options the jobs rely on (adaptive execution with skew-join splitting,
UTC, ANSI arithmetic) and is what the tests and the command line use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "shelfscope",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def cluster_settings(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Session settings sized for a cluster run over ``input_bytes`` of Parquet.

    The initial shuffle partition count allows about 1 GiB of input per
    partition and at least four per core; adaptive execution then merges
    small partitions up to 256 MiB (by size, not by parallelism) and splits
    skewed join partitions, also where the rows are then grouped by the join
    key and need another shuffle for it (sales of one very popular product).  Scans read up to 512 MiB per task.
    """
    gib = 1024**3
    partitions = max(total_cores * 4, input_bytes // gib)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024**2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.files.maxPartitionBytes": str(512 * 1024**2),
    }
