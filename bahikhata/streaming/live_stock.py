"""Live stock: till requests stream in and are admitted against the stock that is left.

Two things are kept between micro-batches: how much of every product was sold
(its standing), and every request with its verdict. A batch admits its new
requests against the standings. Where one of them comes before requests of its
shop that were decided already, these are undone and decided again behind it;
requests before it stay as they are. So the result is what posting all requests
at once in their own order gives, whatever the order of arrival, and a batch
costs as much as its own requests and those that it has to decide again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import dec, nz
from ..operators.posting import admit_sales, distinct_requests, sold_quantities
from ..session import stored
from ..sources.tables import SCHEMAS
from .common import compact, finished_batches, newest_rows, read_log, table_stream

KEYS = ["tenant_id", "product_id"]
STANDING = "tenant_id string, product_id string, sold decimal(18,2), batch_id int"
DECIDED = T.StructType([*SCHEMAS["carts"].fields, T.StructField("status", T.StringType()), T.StructField("batch_id", T.IntegerType())])


def standings(spark: SparkSession, out_dir: str, snapshot_root: str | None = None, before: int | None = None) -> DataFrame:
    """``tenant_id, product_id, sold`` after the last finished batch, or the last one ``before`` another."""
    done = [b for b in finished_batches(f"{out_dir}/standings") if before is None or b < before]
    if not done:
        return spark.createDataFrame([], STANDING).drop("batch_id")
    log = read_log(spark, f"{out_dir}/standings", snapshot_root).where(F.col("batch_id") <= done[-1])
    return newest_rows(log, KEYS, ["sold"]).drop("batch_id")


def decided_since(spark: SparkSession, out_dir: str, seq: int, before: int) -> DataFrame:
    """Requests from ``seq`` on that earlier batches decided, with their newest verdict."""
    if not finished_batches(f"{out_dir}/standings"):
        return spark.createDataFrame([], DECIDED).drop("batch_id")
    log = spark.read.schema(DECIDED).parquet(f"{out_dir}/decided").where((F.col("seq") >= seq) & (F.col("batch_id") < before))
    newest = log.groupBy("request_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["request_id", "batch_id"]).drop("batch_id")


def post(batch: DataFrame, batch_id: int, products: DataFrame, out_dir: str, snapshot_root: str | None = None) -> None:
    """Admits the requests of one micro-batch; a repeated batch replaces its own output."""
    spark = batch.sparkSession
    arrived = stored(spark, distinct_requests(batch))
    first = arrived.agg(F.min("seq")).first()[0]
    if first is None:
        return
    known = decided_since(spark, out_dir, first, batch_id)
    fresh = arrived.join(known.select("request_id"), "request_id", "left_anti")
    since = fresh.groupBy("tenant_id").agg(F.min("seq").alias("since"))
    again = known.join(since, "tenant_id").where(F.col("seq") >= F.col("since")).drop("since")
    carts = stored(spark, again.unionByName(fresh.withColumn("status", F.lit(None).cast("string"))))
    undone = sold_quantities(carts, carts).withColumnRenamed("sold", "undone")
    before = (standings(spark, out_dir, snapshot_root, batch_id).join(undone, KEYS, "left")
              .select(*KEYS, dec(F.col("sold") - nz("undone")).alias("before")))
    left = (products.join(since, "tenant_id", "left_semi").join(before.withColumnRenamed("product_id", "id"), ["tenant_id", "id"], "left")
            .withColumn("opening_stock", nz("opening_stock") - nz("before")))
    requests = carts.drop("status")
    verdicts = stored(spark, admit_sales(requests, left).select("request_id", "status"))
    requests.join(verdicts, "request_id").write.mode("overwrite").parquet(f"{out_dir}/decided/batch_id={batch_id}")
    sold = sold_quantities(verdicts, requests)
    changed = sold.select(*KEYS).union(undone.select(*KEYS)).distinct()
    (changed.join(before, KEYS, "left").join(sold, KEYS, "left").select(*KEYS, dec(nz("before") + nz("sold")).alias("sold"))
     .write.mode("overwrite").parquet(f"{out_dir}/standings/batch_id={batch_id}"))


def start(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, products: DataFrame, max_files: int | None = None,
          available_now: bool = True, snapshot_root: str | None = None) -> StreamingQuery:
    writer = (table_stream(spark, folder, "carts", max_files).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, n: post(df, n, products, out_dir, snapshot_root)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def compact_log(spark: SparkSession, out_dir: str, snapshot_root: str) -> int:
    """Snapshot the newest standing of every product."""
    return compact(spark, f"{out_dir}/standings", snapshot_root, lambda log: newest_rows(log, KEYS, ["sold"]))


def result(spark: SparkSession, out_dir: str, products: DataFrame, snapshot_root: str | None = None) -> DataFrame:
    """Every product with its live stock, accepted quantity and low flag."""
    p = products.select("tenant_id", F.col("id").alias("product_id"), "opening_stock", "minimum_stock", "is_active")
    j = p.join(standings(spark, out_dir, snapshot_root), KEYS, "left")
    stock = dec(nz("opening_stock") - nz("sold"), 12)
    low = F.coalesce(F.col("is_active") & F.col("minimum_stock").isNotNull() & (stock <= F.col("minimum_stock")),
                     F.lit(False))
    return j.select("tenant_id", "product_id", stock.alias("stock"), dec(nz("sold"), 12).alias("accepted_qty"),
                    low.alias("is_low"))
