"""Downloads: catalog, low-stock and end-of-day workbooks, any report per
shop, and the published activity snapshot.

Rows are shaped in parts by many tasks, and one task per shop joins the parts
to a workbook. A sheet holds at most ``SHEET_ROW_LIMIT`` rows; longer ones go
on in further sheets, except in reports, which become delimited text.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fmt import date_text, money_text, text_or_empty
from ..session import scratch_path, ship_package, stored
from ..sources.workbook import SHEET_ROW_LIMIT, row_xml, write_workbook
from .feeds import FEED_COLUMNS
from .ranking import leading, number_rows
from .reports import daily_net, on_day, purchase_report, sales_report
from .reports import low_stock as low_stock_rows

IMPORT_COLUMNS = ["name", "barcode", "category", "brand", "unit", "purchase_price", "selling_price", "gst",
                  "opening_stock", "minimum_stock"]
CATALOG_SHEET = "Products"
LOW_STOCK_SHEET = "Low Stock"
LOW_STOCK_HEADERS = ["Name", "Category", "Brand", "Unit", "Stock", "Minimum"]
SUMMARY_SHEETS = {
    "Summary": ["Date", "Total Sales", "Total Purchases", "Total Expenses", "Net (Sales - Purchases - Expenses)"],
    "Sales": ["Bill No", "Date", "Customer", "Payment Mode", "Amount"],
    "Purchases": ["Date", "Supplier", "Product", "Qty", "Amount"],
    "Expenses": ["Date", "Type", "Amount", "Remarks"],
}
# Text of the single Info cell of an empty end-of-day section.
EMPTY_SECTION_INFO = {
    "Sales": "Aaj koi sale nahi hui",
    "Purchases": "Aaj koi purchase nahi hui",
    "Expenses": "Aaj koi expense nahi hua",
}


def catalog_export(products: DataFrame) -> DataFrame:
    """Every product, active or not, in the ten columns the import reads."""
    rows = products.select(F.col("id").alias("product_id"), "tenant_id", *IMPORT_COLUMNS)
    numbered = number_rows(rows, ["tenant_id"], leading("name"), [F.col("name").asc(), F.col("product_id").asc()])
    return numbered.select("product_id", "tenant_id", "position", *IMPORT_COLUMNS)


def low_stock_export(products: DataFrame) -> DataFrame:
    """The low-stock download rows with text cells and each shop's count."""
    low = low_stock_rows(products)
    counts = low.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("shop_count"))
    numbered = number_rows(low, ["tenant_id"], leading("name"), [F.col("name").asc(), F.col("product_id").asc()], "row_no")
    return numbered.join(counts, "tenant_id", "inner").select(
        "tenant_id", "row_no", "product_id", text_or_empty("name").alias("name"),
        text_or_empty("category").alias("category"), text_or_empty("brand").alias("brand"),
        text_or_empty("unit").alias("unit"), money_text("opening_stock", False).alias("stock"),
        money_text("minimum_stock", False).alias("minimum"), "shop_count")


def _cells(pairs: list[tuple[str, object]]):
    args = []
    for k, v in pairs:
        args += [F.lit(k), v]
    return F.create_map(*args)


def daily_summary_export(tenants, bills, purchases, suppliers, products, expenses, day) -> DataFrame:
    """Rows of each shop's four-sheet end-of-day workbook for ``day``."""
    net = daily_net(tenants, bills, purchases, expenses, day)
    summary = net.select("tenant_id", F.lit("Summary").alias("sheet"), F.lit(1).alias("row_no"), _cells([
        ("Date", F.lit(str(day))), ("Total Sales", money_text("sales")),
        ("Total Purchases", money_text("purchases")), ("Total Expenses", money_text("expenses")),
        ("Net (Sales - Purchases - Expenses)", money_text("net"))]).alias("cells"))
    sales = sales_report(bills, day, day).select("tenant_id", F.lit("Sales").alias("sheet"),
                                                 F.col("position").alias("row_no"), _cells([
        ("Bill No", text_or_empty("bill_number")), ("Date", date_text("bill_date")),
        ("Customer", text_or_empty("customer_name")), ("Payment Mode", text_or_empty("payment_mode")),
        ("Amount", money_text("grand_total", False))]).alias("cells"))
    buys = purchase_report(purchases, suppliers, products, day, day).select(
        "tenant_id", F.lit("Purchases").alias("sheet"), F.col("position").alias("row_no"), _cells([
            ("Date", date_text("purchase_date")), ("Supplier", text_or_empty("supplier")),
            ("Product", text_or_empty("product")), ("Qty", money_text("quantity", False)),
            ("Amount", money_text("total_amount", False))]).alias("cells"))
    spend = number_rows(expenses.where(on_day("expense_date", day)), ["tenant_id"], leading("id"), [F.col("id").asc()],
                        "row_no")
    spend = spend.select("tenant_id", F.lit("Expenses").alias("sheet"), "row_no", _cells([
        ("Date", date_text("expense_date")), ("Type", text_or_empty("expense_type")),
        ("Amount", money_text("amount", False)), ("Remarks", text_or_empty("remarks"))]).alias("cells"))
    shops = tenants.select(F.col("id").alias("tenant_id")).distinct()
    parts = [summary, sales, buys, spend]
    for sheet, info in EMPTY_SECTION_INFO.items():
        have = {"Sales": sales, "Purchases": buys, "Expenses": spend}[sheet].select("tenant_id").distinct()
        parts.append(shops.join(have, "tenant_id", "left_anti").select(
            "tenant_id", F.lit(sheet).alias("sheet"), F.lit(1).alias("row_no"),
            F.create_map(F.lit("Info"), F.lit(info)).alias("cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tenant_id", "sheet", F.col("row_no").cast("int").alias("row_no"), "cells")


PART_SCHEMA = "tenant_id string, sheet string, nth long, part long, path string, rows long"
WRITE_SCHEMA = "tenant_id string, format string, path string, sheets int, rows long"
# Rows of a sheet that one task shapes at a time.
PART_ROWS = 50_000


def _storage(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``folder`` and its path there; the folder is created."""
    fs, root = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + os.path.abspath(folder))
    fs.create_dir(root, recursive=True)
    return fs, root.rstrip("/")


def write_shop_workbooks(rows: DataFrame, out_dir: str, headers: dict[str, list[str]],
                         row_limit: int = SHEET_ROW_LIMIT - 1, shops: DataFrame | None = None) -> DataFrame:
    """Write one workbook per shop from (tenant_id, sheet, row_no, cells), rows numbered from 1 within their sheet.

    ``headers`` gives each sheet's columns in order (and the sheet order);
    cells missing from a row are empty, an ``Info`` cell is written alone.
    A sheet with more than ``row_limit`` rows goes on in further ones, such as
    ``Sales 2``. Tasks shape the rows in parts of up to ``PART_ROWS``, so the
    rows of a large shop spread over many; one task per shop then joins its
    parts, reading one at a time. Of ``shops`` (``tenant_id``), those without
    rows get a workbook of headers. Returns one row per shop: path, sheets, rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parts_dir, order = scratch_path(spark, "sheet-parts"), list(headers)
    before = F.col("row_no").cast("long") - 1
    cut = rows.select("tenant_id", "sheet", "cells", (before % row_limit).alias("row"), F.floor(before / row_limit).alias("nth")).withColumn(
        "part", F.floor(F.col("row") / PART_ROWS))

    def shape(pdf: pd.DataFrame) -> pd.DataFrame:
        columns, xml = headers[pdf["sheet"].iloc[0]], []
        for row, cells in sorted(zip(pdf["row"], pdf["cells"]), key=lambda pair: pair[0]):
            cells = dict(cells)
            xml.append(row_xml(row + 2, [cells["Info"]] if set(cells) == {"Info"} else [cells.get(c, "") for c in columns]))
        fs, root = _storage(parts_dir)
        path = f"{root}/{uuid.uuid4().hex}"  # each attempt of a task writes its own; the one listed counts
        with fs.open_output_stream(path) as fh:
            fh.write(zlib.compress("".join(xml).encode()))
        return pdf[["tenant_id", "sheet", "nth", "part"]].head(1).assign(path=path, rows=len(pdf))

    parts = stored(spark, cut.groupBy("tenant_id", "sheet", "nth", "part").applyInPandas(shape, PART_SCHEMA))
    if shops is not None:
        without = shops.select("tenant_id").distinct().join(parts, "tenant_id", "left_anti")
        parts = parts.unionByName(without, allowMissingColumns=True)

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        tenant, sheets, source = pdf["tenant_id"].iloc[0], [], _storage(parts_dir)[0]

        def pieces(columns: list[str], paths: list[str]) -> Iterator[bytes]:
            yield row_xml(1, columns).encode()
            for path in paths:
                with source.open_input_stream(path) as fh:
                    yield zlib.decompress(fh.read())

        for name in order:
            own = pdf[pdf["sheet"] == name].sort_values(["nth", "part"])
            for nth in range(int(own["nth"].max()) + 1 if len(own) else 1):
                sheets.append((f"{name} {nth + 1}" if nth else name, pieces(headers[name], list(own["path"][own["nth"] == nth]))))
        fs, root = _storage(out_dir)
        path, part = f"{root}/{tenant}.xlsx", f"{root}/.{tenant}-{uuid.uuid4().hex}"  # another attempt may be writing too
        with fs.open_output_stream(part) as fh:
            write_workbook(fh, sheets)
        fs.move(part, path)
        return pd.DataFrame({"tenant_id": [tenant], "format": ["xlsx"], "path": [path], "sheets": [len(sheets)],
                             "rows": [int(pdf["rows"].sum())]})

    return stored(spark, parts.groupBy("tenant_id").applyInPandas(join, WRITE_SCHEMA))


def export_report(report: DataFrame, out_dir: str, sheet: str, columns: list[str],
                  row_limit: int = SHEET_ROW_LIMIT - 1, order_col: str = "position") -> DataFrame:
    """Write a report as one workbook per shop; shops with more rows than a
    sheet holds are written as CSV by Spark's writer, partitioned by shop
    (``<out_dir>/text/<sheet>/tenant_id=...``).

    Rows stand in the order of ``order_col``. Returns (tenant_id, format,
    path, rows) per shop written.
    """
    if order_col != "position":
        report = number_rows(report, ["tenant_id"], leading(order_col), [F.col(order_col).asc(), F.xxhash64(*report.columns)])
    cells = F.create_map(*[x for c in columns for x in (F.lit(c), text_or_empty(c))])
    sizes = report.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
    large = stored(report.sparkSession, sizes.where(F.col("rows") > row_limit))
    long = report.join(large, "tenant_id", "left_anti").select("tenant_id", F.lit(sheet).alias("sheet"), F.col("position").alias("row_no"),
                                                               cells.alias("cells"))
    books = write_shop_workbooks(long, out_dir, {sheet: columns}, row_limit).select("tenant_id", "format", "path", "rows")
    if large.isEmpty():
        return books
    text_dir = f"{out_dir.rstrip('/')}/text/{sheet}"
    (report.join(large, "tenant_id", "left_semi").select("tenant_id", F.col("position").alias("row_no"), *map(text_or_empty, columns))
     .toDF("tenant_id", "row_no", *columns).write.mode("append").partitionBy("tenant_id").option("header", True).csv(text_dir))
    return books.unionByName(large.select("tenant_id", F.lit("csv").alias("format"),
                                          F.concat(F.lit(f"{text_dir}/tenant_id="), F.col("tenant_id")).alias("path"), "rows"))


def publish_snapshot(feed: DataFrame, shops: DataFrame, out_dir: str) -> None:
    """Replace the published feed of each of ``shops`` (``tenant_id``).

    Written partitioned by shop with dynamic partition overwrite, so shops
    outside ``shops`` keep what they have. A shop without feed rows, such as
    one that switched the feed off, gets one row without a section in place
    of its earlier feed; readers leave that row out.
    """
    empty = shops.select("tenant_id").distinct().join(feed, "tenant_id", "left_anti")
    (feed.select(*FEED_COLUMNS).unionByName(empty, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tenant_id").parquet(out_dir))


def read_snapshot(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("section").isNotNull()).select(*FEED_COLUMNS)
