"""Monitoring the till request stream: rows, distinct requests, repeated
deliveries and late arrivals per shop and hour.

Each micro-batch is reduced to one row per (shop, hour, request) - rows seen
and whether it arrived over an hour late - and written to the batch log. The
stream keeps no state of its own, however late a row arrives; the read-back
combines the partial rows of all batches, so a request repeated across
batches still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import compact, read_log, table_stream

# A request counts as late when it reaches the server more than this after it was rung up.
LATE_AFTER = "INTERVAL 1 HOUR"


def hour_of(ts: str) -> F.Column:
    """The UTC hour of an instant, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def partials(carts: DataFrame) -> DataFrame:
    """Per (shop, hour, request): rows seen and whether any arrived late."""
    late = F.col("received_at") > F.col("ts") + F.expr(LATE_AFTER)
    return carts.groupBy("tenant_id", hour_of("ts").alias("hour"), "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(late).alias("late"))


def hourly(parts: DataFrame) -> DataFrame:
    """Combine partial rows into the per-hour figures."""
    per_request = combined_partials(parts)
    out = per_request.groupBy("tenant_id", "hour").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("late"), 1)).alias("late"))
    return out.select("tenant_id", "hour", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeats"),
                      "late")


def start(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files: int | None = None,
          available_now: bool = True):
    def write(df: DataFrame, batch_id: int) -> None:
        partials(df).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    w = (table_stream(spark, folder, "carts", max_files).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def combined_partials(log: DataFrame) -> DataFrame:
    """One partial row per (shop, hour, request) for a whole log."""
    return log.groupBy("tenant_id", "hour", "request_id").agg(F.sum("n").alias("n"), F.max("late").alias("late"))


def result(spark: SparkSession, out_dir: str, snapshot_root: str | None = None) -> DataFrame:
    return hourly(read_log(spark, out_dir, snapshot_root).drop("batch_id"))


def compact_log(spark: SparkSession, out_dir: str, snapshot_root: str) -> int:
    """Snapshot the combined partials of every batch written so far."""
    return compact(spark, out_dir, snapshot_root, combined_partials)
