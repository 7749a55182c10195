"""Catalog and master-data lookups: barcodes, name indexes, retirement
decisions, shop purges and typed-name resolution on till lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank, match_key, ustrip

# Prefix of the automatic barcodes given to products without one.
AUTO_BARCODE_PREFIX = "IN"
# The eight business tables a shop purge empties.
BUSINESS_TABLES = ["products", "suppliers", "customers", "purchases", "bills", "bill_lines", "expenses",
                   "supplier_payments"]


def clean_barcode(c: Column | str) -> Column:
    """Barcode text the till compares: null is '', trimmed, a whole-number
    float loses its ``.0`` (a spreadsheet turned 8901234567890 into
    8901234567890.0)."""
    t = F.coalesce(ustrip(c), F.lit(""))
    return F.when(t.rlike(r"^[0-9]+\.0$"), F.regexp_replace(t, r"\.0$", "")).otherwise(t)


def auto_barcode(product_id: Column | str) -> Column:
    """``IN`` plus the first ten characters of the id without hyphens, upper-cased."""
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    return F.concat(F.lit(AUTO_BARCODE_PREFIX), F.upper(F.substring(F.regexp_replace(pid, "-", ""), 1, 10)))


def barcode_clean(products: DataFrame) -> DataFrame:
    clean = clean_barcode("barcode")
    return products.select(
        F.col("id").alias("product_id"), "tenant_id", "barcode", clean.alias("clean"),
        (F.col("barcode").isNull() | (clean != F.col("barcode"))).alias("changed"))


def duplicate_barcodes(products: DataFrame) -> DataFrame:
    """Cleaned barcodes that two or more products of a shop carry."""
    p = products.select("tenant_id", "id", "is_active", clean_barcode("barcode").alias("barcode")) \
        .where(F.col("barcode") != "")
    out = p.groupBy("tenant_id", "barcode").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
        F.array_sort(F.collect_list("id")).alias("product_ids"))
    return out.where(F.col("products") >= 2)


def backfill_barcodes(products: DataFrame) -> DataFrame:
    """Products without a usable barcode, with the automatic code they get."""
    return products.where(blank("barcode")).select(
        F.col("id").alias("product_id"), "tenant_id", F.col("barcode").alias("old_barcode"),
        auto_barcode("id").alias("new_barcode"))


def products_with_backfilled_barcodes(products: DataFrame) -> DataFrame:
    """The next products table: blank barcodes replaced by automatic codes."""
    return products.withColumn("barcode", F.when(blank("barcode"), auto_barcode("id"))
                               .otherwise(F.col("barcode")))


def barcode_resolve(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve scanned codes to the smallest active product id of the shop.

    ``scans`` has ``tenant_id`` and ``scan``. Stored barcodes are compared
    as stored; the scan is trimmed. Blank scans are reported as blank.
    """
    index = (products.where(F.col("is_active") & F.col("barcode").isNotNull())
             .groupBy("tenant_id", F.col("barcode").alias("code"))
             .agg(F.min("id").alias("product_id")))
    s = scans.select("tenant_id", "scan", ustrip("scan").alias("code"))
    j = s.join(index, ["tenant_id", "code"], "left")
    result = (F.when(F.col("code") == "", "blank").when(F.col("product_id").isNotNull(), "found")
              .otherwise("unknown"))
    return j.select("tenant_id", "scan", result.alias("result"),
                    F.when(F.col("code") != "", F.col("product_id")).alias("product_id"))


def name_index(masters: DataFrame) -> DataFrame:
    """One existing row per (shop, trimmed lower-cased name).

    Among rows sharing a key the greatest name wins, then the greatest id;
    a struct max is a plain aggregate, so the index partially aggregates.
    """
    rows = masters.select("tenant_id", match_key("name").alias("match_key"), F.struct("name", "id").alias("w"))
    return rows.groupBy("tenant_id", "match_key").agg(
        F.max("w").getField("id").alias("entity_id"), F.count(F.lit(1)).alias("candidates"))


def import_match_index(products: DataFrame, suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """The name indexes imports match against, for all three masters."""
    parts = [name_index(df).select("tenant_id", F.lit(kind).alias("kind"), "match_key", "entity_id", "candidates")
             for df, kind in ((products, "product"), (suppliers, "supplier"), (customers, "customer"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _retire(requests: DataFrame, entities: DataFrame, used: DataFrame, id_name: str) -> DataFrame:
    """Outcome per retirement request: not_found, deactivated (in use) or deleted."""
    known = entities.select(F.col("id").alias(id_name), "tenant_id", F.lit(True).alias("_known")).distinct()
    u = used.distinct().withColumn("_used", F.lit(True))
    j = requests.select(id_name, "tenant_id").join(known, ["tenant_id", id_name], "left") \
        .join(u, ["tenant_id", id_name], "left")
    action = (F.when(F.col("_known").isNull(), "not_found").when(F.col("_used"), "deactivated")
              .otherwise("deleted"))
    return j.select(id_name, "tenant_id", action.alias("action"))


def retire_products(requests, products, bill_lines, purchases) -> DataFrame:
    """Retire products: deactivate those used by sales or purchases, delete the rest.

    ``requests`` has (tenant_id, product_id).
    """
    used = (bill_lines.where(F.col("product_id").isNotNull()).select("tenant_id", "product_id")
            .unionByName(purchases.where(F.col("product_id").isNotNull()).select("tenant_id", "product_id")))
    return _retire(requests, products, used, "product_id")


def retire_suppliers(requests, suppliers, purchases) -> DataFrame:
    """Retire suppliers: deactivate those with purchases (opening balances
    count; payments alone do not), delete the rest. ``requests`` has
    (tenant_id, supplier_id)."""
    used = purchases.where(F.col("supplier_id").isNotNull()).select("tenant_id", "supplier_id")
    return _retire(requests, suppliers, used, "supplier_id")


def retire_customers(requests, customers, bills) -> DataFrame:
    """Retire customers: deactivate those whose stored mobile appears on a
    bill of the shop, delete the rest. ``requests`` has (tenant_id, customer_id)."""
    mobiles = (bills.where(F.col("customer_mobile").isNotNull())
               .select("tenant_id", F.col("customer_mobile").alias("mobile")).distinct())
    used = (customers.where(ustrip("mobile") != "")
            .select("tenant_id", F.col("id").alias("customer_id"), "mobile")
            .join(mobiles, ["tenant_id", "mobile"], "left_semi").select("tenant_id", "customer_id"))
    return _retire(requests, customers, used, "customer_id")


def apply_retirement(entities: DataFrame, decisions: DataFrame, id_name: str) -> DataFrame:
    """The next master table: deleted rows removed, deactivated rows inactive."""
    d = decisions.select(F.col(id_name).alias("id"), "tenant_id", "action")
    j = entities.join(d, ["tenant_id", "id"], "left").where(
        F.coalesce(F.col("action"), F.lit("")) != "deleted")
    return j.withColumn("is_active", F.when(F.col("action") == "deactivated", F.lit(False))
                        .otherwise(F.col("is_active"))).select(*entities.columns)


def tenant_purge(purge: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows removed and kept per business table when the shops of ``purge``
    (a ``tenant_id`` column) are wiped.

    Each table is counted per shop first, so the join with the purge list
    sees one row per shop and table.
    """
    purged = purge.select("tenant_id").distinct().withColumn("_purged", F.lit(True))
    parts = []
    for name in BUSINESS_TABLES:
        per_shop = tables[name].groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
        j = per_shop.join(purged, "tenant_id", "left")
        parts.append(j.select(F.lit(name).alias("table_name"),
                              F.when(F.col("_purged"), F.col("n")).otherwise(0).alias("removed"),
                              F.when(F.col("_purged"), 0).otherwise(F.col("n")).alias("kept")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    out = u.groupBy("table_name").agg(F.sum("removed").cast("bigint").alias("removed"),
                                      F.sum("kept").cast("bigint").alias("kept"))
    names = purge.sparkSession.createDataFrame([(n,) for n in BUSINESS_TABLES], "table_name string")
    return names.join(out, "table_name", "left").select(
        "table_name", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))


def without_purged(table: DataFrame, purge: DataFrame) -> DataFrame:
    """A business table without the purged shops' rows."""
    return table.join(purge.select("tenant_id").distinct(), "tenant_id", "left_anti")


def distinct_requests(carts: DataFrame) -> DataFrame:
    """One row per till request; repeated deliveries are identical copies."""
    return carts.dropDuplicates(["request_id"])


def cart_lines(carts: DataFrame) -> DataFrame:
    """Till requests exploded to one row per cart line."""
    return distinct_requests(carts).select(
        "request_id", "tenant_id", "seq", F.explode("lines").alias("l")).select(
        "request_id", "tenant_id", "seq", "l.*")


def name_resolve(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Typed product names on till lines to the smallest same-shop product id."""
    lines = cart_lines(carts).where(F.col("name").isNotNull() & (F.col("qty") > 0)).select(
        "request_id", "line_no", "tenant_id", "name").dropDuplicates(["request_id", "line_no"])
    index = products.groupBy("tenant_id", "name").agg(F.min("id").alias("resolved_id"),
                                                      F.count(F.lit(1)).alias("matches"))
    j = lines.join(index, ["tenant_id", "name"], "left")
    return j.select("request_id", "line_no", "tenant_id", "name", "resolved_id",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
