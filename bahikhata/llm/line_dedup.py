"""Removal of boilerplate lines: lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

#: Within this share of the threshold, sites are counted exactly; the sketch's error is about 1.6 %.
MARGIN = 0.1


def line_key(line: Column) -> Column:
    """Hash of a line without case, outer white space or repeated blanks; null for an empty line."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(keys: DataFrame, sites: int) -> DataFrame:
    """``line``: hashes in ``keys`` (``line``, ``site``) that at least ``sites`` distinct sites have."""
    spread = keys.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("about"))
    spread = spread.filter(F.col("about") >= sites * (1 - MARGIN))
    sure = F.col("about") > sites * (1 + MARGIN)
    near = keys.join(spread.filter(~sure).select("line"), "line", "left_semi")
    exact = near.groupBy("line").agg(F.countDistinct("site").alias("n")).filter(F.col("n") >= sites)
    return spread.filter(sure).select("line").union(exact.select("line"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, site: str = "source", sites: int = 10) -> DataFrame:
    """Documents without the lines that ``sites`` or more distinct sites have.

    A HyperLogLog sketch of sites per line, merged from partial sketches of
    every task, decides all lines but those near the threshold; these get an
    exact distinct count. Every copy of a shared line goes, empty lines stay.
    A null site counts for no line, a null text as empty. Returns a row per
    input row: ``doc_id``, the site, ``text``, ``lines`` and ``removed`` (numbers of lines).
    """
    own = docs.select("doc_id", F.col(site).alias("site"),
                      F.explode(F.array_distinct(F.transform(lines(F.col("text")), line_key))).alias("line"))
    own = stored(spark, own.filter(F.col("line").isNotNull()))
    shared = stored(spark, shared_lines(own.select("line", "site"), sites))
    gone = (own.join(shared, "line").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone")))
    kept = F.filter(lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains("gone", line_key(x)), F.lit(False)))
    out = docs.select("doc_id", site, "text").join(gone, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    n = F.size(lines(F.col("text")))
    return (out.withColumn("kept", kept)
            .select("doc_id", site, F.array_join("kept", "\n").alias("clean"), n.alias("lines"),
                    (n - F.size("kept")).alias("removed")).withColumnRenamed("clean", "text"))
