"""Weekly sales over a stream that drops lines arriving too late.

Retail days are mapped onto an event-time clock (day ``d`` is midnight of
``d`` days after 1970-01-01), so Spark's watermark can track the latest day
seen.  A line whose day is more than ``allowed_lateness_days`` behind the
latest day seen so far is dropped by the stateful aggregation; every other
line counts.  As in any Spark watermark, lateness is judged against the
watermark reached by the previous micro-batch.  Lines without a day are never
late and count under a NULL week.

State is kept per day, so each line is judged by its own day and not by the end
of its week.  The query runs in update mode and writes each batch's updated days
to a folder named after the batch id; weeks (``(day - 1) div 7 + 1``) are summed
from the latest row of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources.sinks import path_exists
from shelfscope.streaming.incremental import BATCH_COLUMN


def day_clock(day: F.Column) -> F.Column:
    """Event time of a retail day."""
    return F.timestamp_seconds(day.cast(T.LongType()) * F.lit(86400))


def daily_with_cutoff(lines: DataFrame, allowed_lateness_days: int = 14) -> DataFrame:
    """Streaming sales per day that ignore lines later than the allowed lateness."""
    # Spark drops what lies at or before the watermark, hence one day more.
    timed = lines.withColumn("event_time", day_clock(F.col("day")))
    return (
        timed.withWatermark("event_time", f"{allowed_lateness_days + 1} days")
        .groupBy("event_time")
        .agg(
            F.count(F.lit(1)).alias("transaction_rows"),
            F.sum("quantity").cast(T.LongType()).alias("units_sold"),
            F.sum("sales_value").cast(T.DecimalType(22, 2)).alias("total_sales"),
        )
        .withColumn("day", F.expr("unix_seconds(event_time) div 86400"))
        .drop("event_time")
    )


UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_rows", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("total_sales", T.DecimalType(22, 2)),
        T.StructField("day", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


def run_weekly_with_cutoff(stream: DataFrame, table: str, checkpoint: str, allowed_lateness_days: int = 14):
    """Run the late-line weekly report over everything that has landed, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    query = (
        daily_with_cutoff(stream, allowed_lateness_days)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_weeks(spark: SparkSession, table: str) -> DataFrame:
    """Sales per week from the latest value of every day written so far."""
    if path_exists(spark, table):
        updates = spark.read.schema(UPDATES_SCHEMA).parquet(table)
    else:
        updates = spark.createDataFrame([], UPDATES_SCHEMA)
    measures = ["transaction_rows", "units_sold", "total_sales"]
    days = updates.groupBy("day").agg(F.max_by(F.struct(*measures), BATCH_COLUMN).alias("latest"))
    return days.groupBy(F.expr("CAST((day - 1) div 7 + 1 AS INT)").alias("retail_week")).agg(
        F.sum("latest.transaction_rows").alias("transaction_rows"),
        F.sum("latest.units_sold").alias("units_sold"),
        F.sum("latest.total_sales").cast(T.DecimalType(22, 2)).alias("total_sales"),
    )
