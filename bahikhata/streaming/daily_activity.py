"""Live day totals per shop: sales, purchases, expenses and net.

Bills, purchases and expenses stream in as three sources, are narrowed to
(shop, day, amount) and unioned; one stateful aggregation keeps the totals of
every (shop, day). There is no watermark: a row dated before days already
seen still updates its day, as the daily feed must. The state is one row per
shop and day, so it grows with calendar days, not with documents. In update
mode only the changed days are emitted; the read-back keeps the newest value
of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import dec, nz
from .common import compact, latest_by_key, newest_rows, run, table_stream

KEYS = ["tenant_id", "day"]
VALUES = ["sales", "purchases", "expenses", "net"]


def day_totals(bills: DataFrame, purchases: DataFrame, expenses: DataFrame) -> DataFrame:
    """Streaming (or batch) totals per shop and day."""
    z = F.lit(0).cast("decimal(12,2)")
    facts = (bills.select("tenant_id", F.col("bill_date").alias("day"), nz("grand_total").alias("s"),
                          z.alias("p"), z.alias("e"))
             .unionByName(purchases.select("tenant_id", F.col("purchase_date").alias("day"), z.alias("s"),
                                           nz("total_amount").alias("p"), z.alias("e")))
             .unionByName(expenses.select("tenant_id", F.col("expense_date").alias("day"), z.alias("s"),
                                          z.alias("p"), nz("amount").alias("e"))))
    agg = facts.groupBy(*KEYS).agg(dec(F.sum("s")).alias("sales"), dec(F.sum("p")).alias("purchases"),
                                   dec(F.sum("e")).alias("expenses"))
    return agg.withColumn("net", dec(F.col("sales") - F.col("purchases") - F.col("expenses")))


def start(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files: int | None = None,
          available_now: bool = True):
    totals = day_totals(table_stream(spark, folder, "bills", max_files),
                        table_stream(spark, folder, "purchases", max_files),
                        table_stream(spark, folder, "expenses", max_files))
    return run(totals, checkpoint, out_dir, available_now)


def result(spark: SparkSession, out_dir: str, snapshot_root: str | None = None) -> DataFrame:
    return latest_by_key(spark, out_dir, KEYS, VALUES, snapshot_root)


def compact_log(spark: SparkSession, out_dir: str, snapshot_root: str) -> int:
    """Snapshot the newest totals of every (shop, day) emitted so far."""
    return compact(spark, out_dir, snapshot_root, lambda log: newest_rows(log, KEYS, VALUES))
