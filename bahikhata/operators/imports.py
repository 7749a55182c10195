"""Merging parsed accounting exports into each shop's masters.

Every file of one job is matched against the masters as they stood before
the job, through the name index (trimmed, lower-cased names; one winner per
name). Updates overwrite the imported fields; the last update of a product
or supplier - by upload time, then file id, then item number - gives its
final values. New rows get ids derived from (file, item), so a rerun of the
same job writes the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec
from ..functions.text import match_key, nonblank_or_null
from ..sources import tally
from .catalog import name_index
from .mobiles import taken_mobiles
from .posting import sale_id

# Minimum stock given to imported products that have none.
DEFAULT_MINIMUM_STOCK = 5
ORDER = ["uploaded_at", "file_id", "item_no"]


def _index(masters: DataFrame, kind: str) -> DataFrame:
    """The name index of one kind of master: (shop, match_key) -> entity_id."""
    return name_index(masters).select("tenant_id", "match_key", "entity_id")


def new_id(file_id, item_no):
    return sale_id(F.lit("import"), F.concat_ws("#", file_id, item_no.cast("string")))


def import_stock_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """One outcome per parsed stock item: updated (existing name) or inserted."""
    idx = _index(products, "product")
    j = items.withColumn("match_key", match_key("name")).join(idx, ["tenant_id", "match_key"], "left")
    cur = products.select("tenant_id", F.col("id").alias("entity_id"), F.col("minimum_stock").alias("cur_min"))
    j = j.join(cur, ["tenant_id", "entity_id"], "left")
    found = F.col("entity_id").isNotNull()
    minimum = F.when(found & F.col("cur_min").isNotNull() & (F.col("cur_min") != 0), F.col("cur_min")) \
        .otherwise(F.lit(DEFAULT_MINIMUM_STOCK))
    return j.select("file_id", "item_no", "tenant_id",
                    F.when(found, "updated").otherwise("inserted").alias("action"),
                    F.col("entity_id").alias("product_id"), "name", "unit", "purchase_price", "selling_price", "gst",
                    "opening_stock", dec(minimum, 12).alias("minimum_stock"), "uploaded_at")


def products_after_stock_import(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next products table: the last update per product applied, inserts appended."""
    fields = ["name", "unit", "purchase_price", "selling_price", "gst", "opening_stock", "minimum_stock"]
    upd = outcomes.where(F.col("action") == "updated").groupBy("tenant_id", F.col("product_id").alias("id")).agg(
        F.max(F.struct(*ORDER, *[F.col(c) for c in fields])).alias("u"))
    j = products.join(upd, ["tenant_id", "id"], "left")
    updated = j.select(*[F.coalesce(F.col(f"u.{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
                         for c in products.columns])
    ins = outcomes.where(F.col("action") == "inserted").select(
        new_id(F.col("file_id"), F.col("item_no")).alias("id"), "tenant_id", "name",
        F.lit(None).cast("string").alias("barcode"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("brand"), "unit", "purchase_price", "selling_price", "gst",
        "opening_stock", "minimum_stock", F.lit(0).cast("decimal(12,2)").alias("default_discount"),
        F.lit(True).alias("is_active"))
    return updated.select(*products.columns).unionByName(ins)


def import_supplier_ledgers(ledgers: DataFrame, suppliers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One outcome per parsed supplier ledger, and whether it adds the
    supplier's opening balance (at most once per supplier, ever)."""
    rows = ledgers.where(F.col("kind") == tally.SUPPLIER_KIND)
    idx = _index(suppliers, "supplier")
    j = rows.withColumn("match_key", match_key("name")).join(idx, ["tenant_id", "match_key"], "left")
    found = F.col("entity_id").isNotNull()
    j = j.withColumn("action", F.when(found, "updated").otherwise("inserted")).withColumn(
        "supplier_id", F.coalesce(F.col("entity_id"), new_id(F.col("file_id"), F.col("item_no"))))
    had = purchases.where(F.col("product_id").isNull() & F.col("supplier_id").isNotNull()).select(
        "tenant_id", "supplier_id").distinct().withColumn("_had", F.lit(True))
    first = j.where(F.col("opening_balance") > 0).groupBy("tenant_id", "supplier_id").agg(
        F.min(F.struct(*ORDER)).alias("first"))
    j = j.join(had, ["tenant_id", "supplier_id"], "left").join(first, ["tenant_id", "supplier_id"], "left")
    is_first = (F.col("first.uploaded_at") == F.col("uploaded_at")) & (F.col("first.file_id") == F.col("file_id")) \
        & (F.col("first.item_no") == F.col("item_no"))
    added = (F.col("opening_balance") > 0) & F.col("_had").isNull() & F.coalesce(is_first, F.lit(False))
    return j.select("file_id", "item_no", "tenant_id", "action", "supplier_id",
                    added.alias("opening_balance_added"), "name", "mobile", "address", "gst_number",
                    "opening_balance", "uploaded_at")


def suppliers_after_ledger_import(suppliers: DataFrame, outcomes: DataFrame) -> DataFrame:
    fields = ["name", "mobile", "address", "gst_number"]
    upd = outcomes.where(F.col("action") == "updated").groupBy("tenant_id", F.col("supplier_id").alias("id")).agg(
        F.max(F.struct(*ORDER, *[F.col(c) for c in fields])).alias("u"))
    j = suppliers.join(upd, ["tenant_id", "id"], "left")
    updated = j.select(*[F.when(F.col("u").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
                         if c in fields else F.col(c) for c in suppliers.columns])
    ins = outcomes.where(F.col("action") == "inserted").select(
        F.col("supplier_id").alias("id"), "tenant_id", *fields, F.lit(True).alias("is_active"))
    return updated.unionByName(ins.select(*suppliers.columns))


def opening_balance_purchases(outcomes: DataFrame, as_of) -> DataFrame:
    """Unpaid, product-less purchases recording newly imported opening balances."""
    a = outcomes.where(F.col("opening_balance_added"))
    zero = F.lit(0).cast("decimal(12,2)")
    return a.select(
        sale_id(F.lit("opening"), F.col("supplier_id")).alias("id"), "tenant_id",
        F.lit(as_of).cast("date").alias("purchase_date"), "supplier_id", F.lit(None).cast("string").alias("product_id"),
        zero.alias("quantity"), zero.alias("purchase_price"), zero.alias("discount"),
        F.lit(0).cast("decimal(5,2)").alias("gst"), zero.alias("transport"),
        F.col("opening_balance").alias("total_amount"), zero.alias("paid_amount"),
        F.lit(None).cast("string").alias("bill_photo_path"), F.lit(None).cast("string").alias("bill_number"))


def import_customer_ledgers(ledgers: DataFrame, customers: DataFrame) -> DataFrame:
    """One outcome per parsed customer ledger: updated, inserted, or error
    when its mobile belongs to another customer at that point of the job.

    Only customers that hold one of the mobiles or are updated are looked at,
    never the whole customer table.
    """
    rows = ledgers.where(F.col("kind") == tally.CUSTOMER_KIND)
    idx = _index(customers, "customer")
    j = rows.withColumn("match_key", match_key("name")).join(idx, ["tenant_id", "match_key"], "left").select(
        "tenant_id", F.struct(*ORDER).alias("turn"), "entity_id",
        F.coalesce("entity_id", F.concat_ws(":", F.lit("new"), "file_id", "item_no")).alias("target"),
        nonblank_or_null("mobile").alias("mobile"))
    cust = customers.select("tenant_id", F.col("id").alias("target"), nonblank_or_null("mobile").alias("mobile"))
    touched = j.where(F.col("mobile").isNotNull()).select("tenant_id", "mobile").distinct()
    holders = cust.join(touched, ["tenant_id", "mobile"], "left_semi").unionByName(
        cust.join(j.select("tenant_id", "target").distinct(), ["tenant_id", "target"], "left_semi")).distinct()
    taken = taken_mobiles(j, holders).withColumn("taken", F.lit(True))
    action = F.when(F.col("taken"), "error").when(F.col("entity_id").isNotNull(), "updated").otherwise("inserted")
    return j.join(taken, ["tenant_id", "turn"], "left").select(
        "turn.file_id", "turn.item_no", "tenant_id", action.alias("action"), F.when(action == "updated", F.col("entity_id")).alias("customer_id"))


def import_summary(files: DataFrame, parsed: DataFrame, stock_out: DataFrame, supplier_out: DataFrame,
                   customer_out: DataFrame, staged_ledgers: DataFrame) -> DataFrame:
    """Counts per uploaded file: items, imported, updated, skipped, errors,
    opening balances and ledgers without a mobile."""
    counts = tally.item_counts(parsed)
    acts = (stock_out.select("file_id", "action", F.lit(False).alias("ob"))
            .unionByName(supplier_out.select("file_id", "action", F.col("opening_balance_added").alias("ob")))
            .unionByName(customer_out.select("file_id", "action", F.lit(False).alias("ob"))))
    per = acts.groupBy("file_id").agg(
        F.count(F.when(F.col("action") == "inserted", 1)).alias("imported"),
        F.count(F.when(F.col("action") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "error", 1)).alias("row_errors"),
        F.count(F.when(F.col("ob"), 1)).alias("opening_balances"))
    nomob = staged_ledgers.where(F.col("mobile") == "").groupBy("file_id").agg(F.count(F.lit(1)).alias("no_mobile"))
    base = files.select("file_id", "tenant_id", "kind").join(
        parsed.select("file_id", F.col("error").alias("file_error")), "file_id", "left")
    j = base.join(counts, "file_id", "left").join(per, "file_id", "left").join(nomob, "file_id", "left")
    ok = F.col("file_error").isNull()

    def n(c):
        return F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("int")
    return j.select("file_id", "tenant_id", "kind", "file_error", n("total").alias("total"),
                    n("imported").alias("imported"), n("updated").alias("updated"), n("skipped").alias("skipped"),
                    (n("skipped") + n("row_errors")).alias("errors"), n("opening_balances").alias("opening_balances"),
                    n("no_mobile").alias("no_mobile"))


def customers_after_ledger_import(customers: DataFrame, outcomes: DataFrame, ledgers: DataFrame) -> DataFrame:
    """The next customers table: accepted updates applied in order, inserts appended."""
    rows = outcomes.join(ledgers.select("file_id", "item_no", "uploaded_at", "name", "mobile", "address"),
                         ["file_id", "item_no"], "left")
    upd = rows.where(F.col("action") == "updated").groupBy("tenant_id", F.col("customer_id").alias("id")).agg(
        F.max(F.struct(*ORDER, "name", "mobile", "address")).alias("u"))
    j = customers.join(upd, ["tenant_id", "id"], "left")
    has = F.col("u").isNotNull()
    updated = j.select(
        "id", "tenant_id", F.when(has, F.col("u.name")).otherwise(F.col("name")).alias("name"),
        F.when(has, nonblank_or_null(F.col("u.mobile"))).otherwise(F.col("mobile")).alias("mobile"),
        F.when(has, F.col("u.address")).otherwise(F.col("address")).alias("address"), "is_active")
    ins = rows.where(F.col("action") == "inserted").select(
        new_id(F.col("file_id"), F.col("item_no")).alias("id"), "tenant_id", "name",
        nonblank_or_null(F.col("mobile")).alias("mobile"), "address", F.lit(True).alias("is_active"))
    return updated.select(*customers.columns).unionByName(ins.select(*customers.columns))

