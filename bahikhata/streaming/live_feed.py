"""The published activity feed, kept current while documents stream in.

Every micro-batch finds the shops whose latest day it touches and writes each
one's whole feed of that day anew, from the feed shown so far and the new
documents. Then it writes which batch holds each shop's feed, its day and the
time: this record makes all feeds of a batch visible at once. A batch that is
repeated after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.fmt import date_text, screen_money, sync_time
from ..functions.money import nz
from ..operators.feeds import FEED_COLUMNS, feed_entries, feed_shops, laid_out
from ..session import stored
from ..sources.tables import Tables
from .common import finished_batches, table_stream

PUBLISHED = "tenant_id string, day date, batch_id long, published_at timestamp"
FEED = ("tenant_id string, section string, position int, item string, party string, mode string, quantity decimal(12,2), "
        "amount decimal(18,2), id string, batch_id long")


def published(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Which batch holds each shop's feed, its day and when it was published; as it was ``before`` a batch if given."""
    done = [b for b in finished_batches(f"{out_dir}/published") if before is None or b < before]
    if not done:
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(f"{out_dir}/published/batch_id={done[-1]}")


def shown(spark: SparkSession, out_dir: str, shops: DataFrame) -> DataFrame:
    """The stored feeds of ``shops`` (rows like ``published``), with the day of each."""
    if not finished_batches(f"{out_dir}/published"):
        return spark.createDataFrame([], FEED).join(shops.select("tenant_id", "batch_id", "day"), ["tenant_id", "batch_id"])
    feeds = spark.read.schema(FEED).parquet(f"{out_dir}/feeds")
    return feeds.join(shops.select("tenant_id", "batch_id", "day"), ["tenant_id", "batch_id"])


def publish(arrived: DataFrame, batch_id: int, tenants: DataFrame, out_dir: str) -> None:
    """Publishes the feeds that one micro-batch of ``arrived`` entries changes."""
    spark = arrived.sparkSession
    new = stored(spark, arrived.join(feed_shops(tenants), "tenant_id", "left_semi"))
    before = published(spark, out_dir, batch_id)
    touched = (new.groupBy("tenant_id").agg(F.max("day").alias("new_day"))
               .join(before, "tenant_id", "left").where(F.col("day").isNull() | (F.col("new_day") >= F.col("day"))))
    days = stored(spark, touched.select("tenant_id", F.col("new_day").alias("day"), "batch_id", F.col("day").alias("old_day")))
    same_day = days.where(F.col("old_day") == F.col("day"))
    entries = new.join(days.select("tenant_id", "day"), ["tenant_id", "day"], "left_semi").unionByName(
        shown(spark, out_dir, same_day).where(F.col("section") != "totals").select(*new.columns))

    def total(section: str) -> F.Column:
        return nz(F.sum(F.when(F.col("section") == section, F.col("amount")))).alias(section)

    totals = entries.groupBy("tenant_id").agg(*map(total, ("sales", "purchases", "expenses")))
    laid_out(entries, totals).write.mode("overwrite").parquet(f"{out_dir}/feeds/batch_id={batch_id}")
    now = days.select("tenant_id", "day", F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("published_at"))
    before.join(days, "tenant_id", "left_anti").unionByName(now).write.mode("overwrite").parquet(
        f"{out_dir}/published/batch_id={batch_id}")


def start(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    t = Tables(spark, folder)
    tenants = t.tenants
    entries = feed_entries(table_stream(spark, folder, "bills", max_files), table_stream(spark, folder, "purchases", max_files),
                           t.suppliers, t.products, table_stream(spark, folder, "expenses", max_files))
    writer = entries.writeStream.foreachBatch(lambda df, n: publish(df, n, tenants, out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def headings(spark: SparkSession, out_dir: str) -> DataFrame:
    """What stands above every published feed: ``tenant_id, title, synced, sales, purchases, expenses``, as screens show them."""
    live = published(spark, out_dir)
    totals = shown(spark, out_dir, live).where(F.col("section") == "totals").groupBy("tenant_id").pivot("position", [1, 2, 3]).agg(F.first("amount"))
    return live.join(totals, "tenant_id").select(
        "tenant_id", F.concat(F.lit("Today's Activity — "), date_text("day")).alias("title"),
        F.concat(F.lit("Last synced: "), sync_time("published_at")).alias("synced"),
        *[screen_money(F.col(f"`{i}`")).alias(name) for i, name in enumerate(("sales", "purchases", "expenses"), 1)])


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every shop's published feed, with its day."""
    return shown(spark, out_dir, published(spark, out_dir)).select("tenant_id", "day", *FEED_COLUMNS[1:])
