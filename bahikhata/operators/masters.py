"""Add and edit requests for products, suppliers, customers and expenses.

Requests carry ``tenant_id, request_id, seq, op`` (``add`` or ``edit``; for
expenses ``add`` or ``delete``) and the fields of the row. Each job returns
one outcome per request and the next version of the table. Edits replace
every field of the row; the last valid edit of a row by ``seq`` wins. New
rows get ids derived from the request, so a rerun writes the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec
from ..functions.text import nonblank_or_null, ustrip
from .mobiles import taken_mobiles
from .posting import sale_id

PRODUCT_FIELDS = ["name", "barcode", "category", "brand", "unit", "purchase_price", "selling_price", "gst",
                  "opening_stock", "minimum_stock", "default_discount", "is_active"]
SUPPLIER_FIELDS = ["name", "mobile", "address", "gst_number", "is_active"]
CUSTOMER_FIELDS = ["name", "mobile", "address", "is_active"]
DEFAULT_UNIT = "Pcs"


def _new_id(kind: str) -> Column:
    return sale_id(F.col("tenant_id"), F.concat(F.lit(kind + "#"), F.col("request_id")))


def _apply(table: DataFrame, requests: DataFrame, id_col: str, fields: list[str], cleaned: dict[str, Column],
           kind: str) -> tuple[DataFrame, DataFrame]:
    """Validate, resolve targets, and build outcomes and the next table."""
    known = table.select("tenant_id", F.col("id").alias(id_col), F.lit(True).alias("_known"))
    r = requests.select("*", *[c.alias(f"_v_{k}") for k, c in cleaned.items()])
    r = r.join(known, ["tenant_id", id_col], "left")
    reason = (F.when(F.col("_v_name").isNull(), "name_required")
              .when((F.col("op") == "edit") & F.col("_known").isNull(), "not_found")
              .when(~F.col("op").isin("add", "edit"), "bad_op"))
    r = r.withColumn("reason", reason).withColumn(
        "target", F.when(F.col("op") == "add", _new_id(kind)).otherwise(F.col(id_col)))
    outcomes = r.select("request_id", "tenant_id", "op", F.col("target").alias(id_col),
                        F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
    ok = r.where(F.col("reason").isNull())
    last = ok.groupBy("tenant_id", F.col("target").alias("id")).agg(
        F.max(F.struct("seq", "request_id", *[F.col(f"_v_{f}").alias(f) for f in fields])).alias("u"))
    edited = table.join(last, ["tenant_id", "id"], "left").select(
        *[F.when(F.col("u").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
          for c in table.columns])
    added = last.join(known.withColumnRenamed(id_col, "id"), ["tenant_id", "id"], "left_anti").select(
        "id", "tenant_id", *[F.col(f"u.{f}").alias(f) for f in fields])
    return outcomes, edited.unionByName(added.select(*table.columns))


def product_changes(requests: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names are trimmed and required; a blank barcode is null; new rows are
    active with unit Pcs and zero amounts unless given."""
    add = F.col("op") == "add"
    zero = F.lit(0)
    cleaned = {
        "name": nonblank_or_null(F.col("name")), "barcode": nonblank_or_null(F.col("barcode")),
        "category": F.col("category"), "brand": F.col("brand"),
        "unit": F.when(add, F.coalesce(nonblank_or_null(F.col("unit")), F.lit(DEFAULT_UNIT))).otherwise(F.col("unit")),
        **{c: dec(F.when(add, F.coalesce(F.col(c), zero)).otherwise(F.col(c)), 5 if c == "gst" else 12)
           for c in ["purchase_price", "selling_price", "gst", "opening_stock", "minimum_stock", "default_discount"]},
        "is_active": F.when(add, F.lit(True)).otherwise(F.coalesce(F.col("is_active"), F.lit(True))),
    }
    return _apply(products, requests, "product_id", PRODUCT_FIELDS, cleaned, "product")


def supplier_changes(requests: DataFrame, suppliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names are trimmed and required; no uniqueness rule; new rows are active."""
    add = F.col("op") == "add"
    cleaned = {"name": nonblank_or_null(F.col("name")), "mobile": ustrip(F.col("mobile")),
               "address": ustrip(F.col("address")), "gst_number": ustrip(F.col("gst_number")),
               "is_active": F.when(add, F.lit(True)).otherwise(F.coalesce(F.col("is_active"), F.lit(True)))}
    return _apply(suppliers, requests, "supplier_id", SUPPLIER_FIELDS, cleaned, "supplier")


def customer_changes(requests: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer adds and edits in order; a request that would give a mobile
    held by another customer of the shop is rejected.

    Only customers that a request names, or that hold a mobile that one asks
    for, are looked at.
    """
    add = F.col("op") == "add"
    cleaned = {"name": nonblank_or_null(F.col("name")), "mobile": nonblank_or_null(F.col("mobile")),
               "address": ustrip(F.col("address")),
               "is_active": F.when(add, F.lit(True)).otherwise(F.coalesce(F.col("is_active"), F.lit(True)))}
    known = customers.select("tenant_id", F.col("id").alias("customer_id"), F.lit(True).alias("_k"))
    valid = requests.join(known, ["tenant_id", "customer_id"], "left").where(
        nonblank_or_null(F.col("name")).isNotNull() & (add | ((F.col("op") == "edit") & F.col("_k").isNotNull())))
    req = valid.select("tenant_id", F.struct("seq", "request_id").alias("turn"),
                       F.when(add, _new_id("customer")).otherwise(F.col("customer_id")).alias("target"),
                       nonblank_or_null(F.col("mobile")).alias("mobile"))
    asked = req.where(F.col("mobile").isNotNull()).select("tenant_id", "mobile").distinct()
    cur = customers.select("tenant_id", F.col("id").alias("target"), nonblank_or_null(F.col("mobile")).alias("mobile"))
    holders = cur.join(asked, ["tenant_id", "mobile"], "left_semi").unionByName(
        cur.join(req.select("tenant_id", "target").distinct(), ["tenant_id", "target"], "left_semi")).distinct()
    clashing = taken_mobiles(req, holders).select("turn.request_id")
    allowed = requests.join(clashing, "request_id", "left_anti")
    outcomes, nxt = _apply(customers, allowed, "customer_id", CUSTOMER_FIELDS, cleaned, "customer")
    rejected = requests.join(clashing, "request_id", "left_semi").select(
        "request_id", "tenant_id", "op", F.when(add, _new_id("customer")).otherwise(F.col("customer_id"))
        .alias("customer_id"), F.lit("rejected").alias("status"), F.lit("mobile_taken").alias("reason"))
    return outcomes.unionByName(rejected), nxt


def expense_changes(requests: DataFrame, expenses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add validated expenses (trimmed type required, amount above zero) and
    hard-delete expenses by id. ``requests``: tenant_id, request_id, seq, op,
    expense_id, expense_date, expense_type, amount, remarks."""
    known = expenses.select("tenant_id", F.col("id").alias("expense_id"), F.lit(True).alias("_k"))
    r = requests.join(known, ["tenant_id", "expense_id"], "left")
    t = nonblank_or_null(F.col("expense_type"))
    reason = (F.when(F.col("op") == "delete", F.when(F.col("_k").isNull(), "not_found"))
              .when(F.col("op") != "add", "bad_op")
              .when(t.isNull(), "type_required")
              .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), "amount_not_positive"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", "tenant_id", "op",
                        F.when(F.col("op") == "add", _new_id("expense")).otherwise(F.col("expense_id"))
                        .alias("expense_id"),
                        F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
    ok = r.where(F.col("reason").isNull())
    gone = ok.where(F.col("op") == "delete").select("tenant_id", F.col("expense_id").alias("id"))
    new = ok.where(F.col("op") == "add").select(_new_id("expense").alias("id"), "tenant_id", "expense_date",
                                                t.alias("expense_type"), dec(F.col("amount"), 12).alias("amount"),
                                                "remarks")
    return outcomes, expenses.join(gone, ["tenant_id", "id"], "left_anti").unionByName(new)
