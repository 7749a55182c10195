"""Exact removal of repeated texts against a persistent index of digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest() -> Column:
    return F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``code_points`` of the text and SHA-256 of it without white space; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("code_points"), text_digest().alias("text_sha256"))


def append(texts: DataFrame, index: str, buckets: int) -> None:
    """Adds rows to the table ``index``, bucketed and sorted by digest; creates it where it is missing."""
    (texts.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def deduplicate(spark: SparkSession, docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Adds the new texts among ``docs`` to the table ``index`` and says which row of each text stays.

    Two texts are equal when they are identical without white space. The index
    has one row per text, bucketed and sorted by digest: a load is grouped by
    digest first, then one sort-merge anti-join, which leaves the index where
    it lies, finds what is new. A missing index is created empty before. Of equal texts of one load, the row with the
    most code points stays, then the smallest ``doc_id`` (null last); a text
    known from an earlier load keeps the row that it has. Returns a row per
    input row: ``doc_id, keep_id, group_size`` (rows of this load with the
    text, and those of the load that brought it), ``kept, text_sha256``. Of
    repeated rows one stays. No documents give no rows and an index that stays
    as it is.
    """
    checkpoint_root(spark)
    load = uuid.uuid4().hex
    rows = text_digests(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    best = F.min(F.struct((-F.col("code_points")).alias("size"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    texts = (rows.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("copies"))
             .withColumn("digest", F.unhex("text_sha256")))
    fresh = texts.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"),
                         F.col("copies").alias("first_copies"), F.lit(load).alias("load"))
    if not spark.catalog.tableExists(index):
        append(spark.createDataFrame([], fresh.schema), index, buckets)
    append(fresh.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti"), index, buckets)

    known = texts.select("digest", "text_sha256", "copies").join(spark.table(index).hint("merge"), "digest").drop("digest")
    new = F.col("load") == load
    return rows.join(known, "text_sha256").select(
        "doc_id", "keep_id", (F.col("copies") + F.when(new, 0).otherwise(F.col("first_copies"))).alias("group_size"),
        (new & (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def without_copies(spark: SparkSession, docs: DataFrame, index: str) -> DataFrame:
    """The documents that stay of ``docs``, all columns as they are: one of each text that ``index`` did not have."""
    def named(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id")

    # Joined by text and id, so that the copies of a frequent text spread over all tasks.
    kept = deduplicate(spark, docs, index).filter("kept").select("text_sha256", named("keep_id"))
    rows = docs.select(F.struct("*").alias("row"), text_digest().alias("text_sha256"), named("doc_id"))
    return rows.join(kept, ["text_sha256", "id"]).groupBy("text_sha256", "id").agg(F.first("row").alias("row")).select("row.*")
