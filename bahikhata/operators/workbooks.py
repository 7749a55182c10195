"""Importing product workbooks into the catalog.

Uploads are read with Spark's ``binaryFile`` source; one Arrow-batched
helper turns each workbook into rows of cell texts (an unreadable file
becomes an error row, not a failure). Header matching, validation, coercion
and the merge by barcode are Spark expressions and joins, so files with
different header layouts can be imported in one job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec
from ..session import ship_package
from ..functions.text import nonblank_or_null, ustrip
from ..sources.workbook import read_first_sheet
from .catalog import clean_barcode
from .exports import IMPORT_COLUMNS
from .posting import sale_id

ROWS_SCHEMA = "path string, row_no int, headers array<string>, cells array<string>, error string"
NUMBER_COLUMNS = ["purchase_price", "selling_price", "gst", "opening_stock", "minimum_stock"]
# Defaults of a missing or unreadable cell.
NUMBER_DEFAULTS = {"purchase_price": 0, "selling_price": 0, "gst": 5, "opening_stock": 0, "minimum_stock": 5}
TEXT_DEFAULTS = {"category": "", "brand": "", "unit": "Pcs"}


def _workbook_rows(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                _, rows = read_first_sheet(bytes(content))
            except Exception as exc:  # any unreadable upload is reported per file
                out.append((path, 0, None, None, f"unreadable: {type(exc).__name__}"))
                continue
            if not rows:
                out.append((path, 0, [], None, "empty"))
                continue
            headers = [str(h) for h in rows[0]]
            for i, cells in enumerate(rows[1:]):
                out.append((path, i + 2, headers, [str(c) for c in cells], None))
        yield pd.DataFrame(out, columns=["path", "row_no", "headers", "cells", "error"])


def workbook_rows(files: DataFrame) -> DataFrame:
    """Rows of each upload's first sheet: (path, tenant_id, row_no, headers,
    cells, error). ``files`` is a ``binaryFile`` read (path, content) with the
    uploading shop's ``tenant_id``; row_no is the sheet row, so the first
    data row is 2."""
    ship_package(files.sparkSession)
    rows = files.select("path", "content").mapInPandas(_workbook_rows, ROWS_SCHEMA)
    return rows.join(files.select("path", "tenant_id"), "path", "inner")


def _norm(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), r"[\s_]", "")


def matched_columns(rows: DataFrame) -> DataFrame:
    """Each import column's value by loose header match (case, spaces and
    underscores ignored; the first matching header wins)."""
    norm_headers = F.transform("headers", lambda h: _norm(h))
    out = rows.withColumn("_h", norm_headers)
    for c in IMPORT_COLUMNS:
        pos = F.array_position(F.col("_h"), F.lit(c.replace("_", "")))
        out = out.withColumn(f"_raw_{c}", F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))))
    return out.withColumn("_has_name", F.array_position(F.col("_h"), F.lit("name")) > 0)


def _number(c: str) -> Column:
    return F.coalesce(ustrip(F.col(f"_raw_{c}")).try_cast("decimal(12,2)"),
                      F.lit(NUMBER_DEFAULTS[c])).cast("decimal(5,2)" if c == "gst" else "decimal(12,2)")


def coerced(rows: DataFrame) -> DataFrame:
    """Validated, coerced import rows with a ``reason`` for rejected ones."""
    m = matched_columns(rows)
    name = ustrip(F.col("_raw_name"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(~F.col("_has_name"), "no_name_column")
              .when(F.coalesce(name, F.lit("")) == "", "name_required")
              .when(F.lower(name) == "nan", "name_required"))
    barcode = F.when(clean_barcode(F.col("_raw_barcode")) != "", clean_barcode(F.col("_raw_barcode")))
    return m.select(
        "path", "row_no", "tenant_id", reason.alias("reason"), name.alias("name"), barcode.alias("barcode"),
        *[F.coalesce(nonblank_or_null(F.col(f"_raw_{c}")), F.lit(d)).alias(c) for c, d in TEXT_DEFAULTS.items()],
        *[_number(c).alias(c) for c in NUMBER_COLUMNS])


def barcode_index(products: DataFrame) -> DataFrame:
    """One target product per (shop, cleaned barcode): among duplicates the
    last in name order wins, then the greatest id."""
    p = products.select("tenant_id", "id", "name", clean_barcode("barcode").alias("code")).where(F.col("code") != "")
    return p.groupBy("tenant_id", "code").agg(F.max(F.struct("name", "id")).getField("id").alias("product_id"))


def import_products(rows: DataFrame, products: DataFrame, update_existing_by_barcode: bool = True
                    ) -> tuple[DataFrame, DataFrame]:
    """Merge coerced workbook rows into the catalog.

    A row whose barcode matches an existing product of the shop overwrites
    the ten import columns and keeps ``default_discount`` and ``is_active``;
    every other valid row is inserted (with the flag off, all are). Every
    file is matched against the catalog as it stood before the job. Returns
    (outcomes per row, next products).
    """
    c = coerced(rows)
    if update_existing_by_barcode:
        c = c.join(barcode_index(products).withColumnRenamed("code", "barcode"), ["tenant_id", "barcode"], "left")
    else:
        c = c.withColumn("product_id", F.lit(None).cast("string"))
    action = F.when(F.col("reason").isNotNull(), "error").when(F.col("product_id").isNotNull(), "updated") \
        .otherwise("inserted")
    c = c.withColumn("action", action)
    new_id = sale_id(F.col("tenant_id"), F.concat_ws("#", F.col("path"), F.col("row_no").cast("string")))
    outcomes = c.select("path", "row_no", "tenant_id", "action", "reason",
                        F.when(F.col("action") == "updated", F.col("product_id"))
                        .when(F.col("action") == "inserted", new_id).alias("product_id"))
    order = Window.partitionBy("tenant_id", "product_id").orderBy(F.col("path").desc(), F.col("row_no").desc())
    upd = (c.where(F.col("action") == "updated").withColumn("_r", F.row_number().over(order))
           .where(F.col("_r") == 1).select(F.col("product_id").alias("id"), "tenant_id",
                                           *[F.col(x).alias(f"_n_{x}") for x in IMPORT_COLUMNS]))
    j = products.join(upd, ["tenant_id", "id"], "left")
    hit = F.col("_n_name").isNotNull()
    updated = j.select(*[F.when(hit, F.col(f"_n_{x}")).otherwise(F.col(x)).alias(x) if x in IMPORT_COLUMNS
                         else F.col(x) for x in products.columns])
    ins = c.where(F.col("action") == "inserted").select(
        new_id.alias("id"), "tenant_id", *IMPORT_COLUMNS, dec(F.lit(0), 12).alias("default_discount"),
        F.lit(True).alias("is_active"))
    return outcomes, updated.unionByName(ins.select(*products.columns))


def import_counts(outcomes: DataFrame) -> DataFrame:
    """Per uploaded file: rows, imported, updated and errors."""
    return outcomes.groupBy("path", "tenant_id").agg(
        F.count(F.when(F.col("row_no") > 0, 1)).alias("total"),
        F.count(F.when(F.col("action") == "inserted", 1)).alias("imported"),
        F.count(F.when(F.col("action") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "error", 1)).alias("errors"))
