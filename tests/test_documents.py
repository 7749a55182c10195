"""Documents and downloads: SQL checks of their rows, workbook round trips,
snapshot idempotence and the delimited-text fallback."""

import os
import re
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from bahikhata.operators import exports

from .conftest import assert_matches_sql


def test_snapshot_replaces_the_feed_of_its_shops(spark, small_dir):
    from bahikhata.plans.reports import activity_feed
    feed = activity_feed(spark, small_dir)
    shops = feed.select("tenant_id").distinct()
    out = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "feed")
    for _ in range(2):
        exports.publish_snapshot(feed, shops, out)
        assert exports.read_snapshot(spark, out).count() == feed.count()
    off = shops.orderBy("tenant_id").first().tenant_id
    exports.publish_snapshot(feed.limit(0), shops.where(F.col("tenant_id") == off), out)
    left = exports.read_snapshot(spark, out)
    assert left.count() == feed.where(F.col("tenant_id") != off).count()
    assert not left.where(F.col("tenant_id") == off).count()


def test_report_export_falls_back_to_text(spark, small_dir):
    from bahikhata.plans.reports import low_stock
    low = low_stock(spark, small_dir)
    out = tempfile.mkdtemp(prefix="report-")
    counts = {r.tenant_id: r["count"] for r in low.groupBy("tenant_id").count().collect()}
    limit = sorted(counts.values())[len(counts) // 2]
    manifest = exports.export_report(low, out, "Low Stock", ["name", "opening_stock"], row_limit=limit,
                                     order_col="name").collect()
    got = {r.tenant_id: (r.format, r.rows) for r in manifest}
    assert got == {t: ("xlsx" if n <= limit else "csv", n) for t, n in counts.items()}
    text = spark.read.option("header", True).csv(os.path.join(out, "text", "Low Stock"))
    assert text.count() == sum(n for n in counts.values() if n > limit)


def test_a_large_shop_gets_further_sheets_from_several_parts(spark, monkeypatch):
    monkeypatch.setattr(exports, "PART_ROWS", 7)
    cells = F.create_map(F.lit("n"), F.col("id").cast("string"))
    big = spark.range(1, 96).select(F.lit("big").alias("tenant_id"), F.lit("Items").alias("sheet"), F.col("id").alias("row_no"), cells.alias("cells"))
    small = big.where("row_no = 1").withColumn("tenant_id", F.lit("small"))
    shops = spark.createDataFrame([("big",), ("small",), ("none",)], "tenant_id string")
    books = exports.write_shop_workbooks(big.union(small).repartition(5), tempfile.mkdtemp(prefix="parts-"), {"Items": ["n"], "Notes": ["x"]},
                                         row_limit=40, shops=shops).collect()
    assert {b.tenant_id: (b.sheets, b.rows) for b in books} == {"big": (4, 95), "small": (2, 1), "none": (2, 0)}
    with zipfile.ZipFile(next(b.path for b in books if b.tenant_id == "big")) as z:
        names = re.findall(r'sheet name="([^"]+)"', z.read("xl/workbook.xml").decode())
        rows = [re.findall(r'<row r="(\d+)">.*?>([^<>]*)</t>', z.read(f"xl/worksheets/sheet{i}.xml").decode()) for i in range(1, 5)]
    assert names == ["Items", "Items 2", "Items 3", "Notes"] and rows[3] == [("1", "x")]
    assert [v for part in rows[:3] for _, v in part[1:]] == [str(i) for i in range(1, 96)]
    assert all([int(r) for r, _ in part] == list(range(1, len(part) + 1)) and part[0][1] == "n" for part in rows[:3])
