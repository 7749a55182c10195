"""Jobs that change tables: they decide once, store what follows and return the outcomes.

Every run writes to a folder of its own: ``outcomes``, the next version of each
table that changes as a whole (``products``), and the rows to append to tables
that only grow (``new_bills``). One record, written last, names all of a run's
tables. ``committed`` reads through it, so readers see the tables of a whole
run or none. The given tables stay as they are, so a run that failed can be
repeated and gives the same rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import dec, nz
from ..operators import catalog, imports, masters, posting, purchasing, tenancy, workbooks
from ..session import scratch_path, stored

COMMIT = "committed_at double, run string, table string"


def nothing(outcomes: DataFrame) -> dict[str, DataFrame]:
    return {}


def store(outcomes: DataFrame, follows: Callable[[DataFrame], dict[str, DataFrame]] = nothing,
          out: str | None = None) -> DataFrame:
    """Writes ``outcomes`` and the tables that follow from the stored ones, then commits them together below ``out``.

    Returns the stored outcomes. ``out`` may hold earlier runs; without it a
    new folder below the session's checkpoint folder is used.
    """
    spark = outcomes.sparkSession
    out, run = out or scratch_path(spark, "changes"), uuid.uuid4().hex
    outcomes.write.parquet(f"{out}/runs/{run}/outcomes")
    decided = spark.read.schema(outcomes.schema).parquet(f"{out}/runs/{run}/outcomes")
    tables = follows(decided)
    for name, table in tables.items():
        table.write.parquet(f"{out}/runs/{run}/{name}")
    # One file, so that it appears whole.
    record = spark.createDataFrame([(time.time(), run, name) for name in ("outcomes", *tables)], COMMIT)
    record.coalesce(1).write.mode("append").parquet(f"{out}/commits")
    return decided


def committed(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables of the newest finished run below ``out`` by name; none before one has finished."""
    try:
        runs = spark.read.schema(COMMIT).parquet(f"{out}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = runs.agg(F.max(F.struct("committed_at", "run")).alias("r")).first().r
    if newest is None:
        return {}
    return {r.table: spark.read.parquet(f"{out}/runs/{newest.run}/{r.table}")
            for r in runs.where(F.col("run") == newest.run).collect()}


def store_all(decided: tuple[DataFrame, ...], names: list[str], out: str | None) -> DataFrame:
    """``store`` for operators that return their outcomes and the tables called ``names``."""
    outcomes, *tables = decided
    return store(outcomes, lambda d: dict(zip(names, tables, strict=True)), out)


def post_sales(carts: DataFrame, products: DataFrame, customers: DataFrame, out: str | None = None) -> DataFrame:
    """Posts till requests: new bills with their lines, lowered stock and saved buyers."""
    decided = store(posting.admit_sales(carts, products), lambda d: {
        "new_bills": posting.accepted_bills(d),
        "new_bill_lines": posting.accepted_lines(d, carts),
        "products": posting.lowered_stock(products, d, carts),
        "customers": posting.customers_with_captured(customers, posting.capture_customers(d, customers)),
    }, out)
    return decided.select(*posting.OUTCOME_COLUMNS)


def post_documents(carts: DataFrame, supplier_bills: DataFrame, products: DataFrame, suppliers: DataFrame,
                   customers: DataFrame, out: str | None = None) -> DataFrame:
    """Posts till requests and supplier bills together, by the time they came in, and stores the resulting books.

    Goods of an accepted supplier bill can be sold from then on. Whether a
    supplier bill is accepted does not depend on stock, so these are decided
    first. Returns every product's stock and how it came about.
    """
    spark, out = carts.sparkSession, out or scratch_path(carts.sparkSession, "changes")
    products = products.withColumn("opening_stock", dec(nz("opening_stock"), 12))
    bills, lines = purchasing.post_purchase_bills(*purchasing.entered_bills(supplier_bills), suppliers, products)
    lines = stored(spark, lines)
    received = lines.select("tenant_id", "product_id", F.col("ts").alias("at"), "quantity")
    store(posting.admit_sales(carts, products, received), lambda d: {
        "supplier_bill_outcomes": bills,
        "new_bills": posting.accepted_bills(d),
        "new_bill_lines": posting.accepted_lines(d, carts),
        "new_purchases": purchasing.bill_purchase_rows(lines),
        "new_supplier_payments": purchasing.bill_payment_rows(lines),
        "products": purchasing.restocked(posting.lowered_stock(products, d, carts), lines),
        "customers": posting.customers_with_captured(customers, posting.capture_customers(d, customers)),
        "stock_moves": posting.stock_moves(products, received, d, carts),
    }, out)
    return committed(spark, out)["stock_moves"]


def capture_customers(carts: DataFrame, products: DataFrame, customers: DataFrame, out: str | None = None) -> DataFrame:
    """Saves the buyers of accepted sales that asked for it."""
    captured = posting.capture_customers(posting.admit_sales(carts, products), customers)
    return store(captured, lambda d: {"customers": posting.customers_with_captured(customers, d)}, out)


def apply_supplier_payments(requests: DataFrame, payments: DataFrame, purchases: DataFrame,
                            out: str | None = None) -> DataFrame:
    """Rebuilds what is paid of every purchase; rejected payments leave the log."""
    return store(posting.replay_supplier_payments(requests, purchases), lambda d: {
        "purchases": posting.purchases_with_replayed_paid(purchases, d, payments),
        "supplier_payments": posting.accepted_payment_log(payments, d),
    }, out)


def post_opening_balances(requests: DataFrame, purchases: DataFrame, suppliers: DataFrame,
                          out: str | None = None) -> DataFrame:
    """Records suppliers' opening balances as unpaid purchases, once per supplier."""
    outcomes, new_purchases = purchasing.post_opening_balances(requests, purchases, suppliers)
    return store(outcomes, lambda d: {"new_purchases": new_purchases}, out)


def backfill_barcodes(products: DataFrame, out: str | None = None) -> DataFrame:
    """Gives products without a barcode their automatic one."""
    return store(catalog.backfill_barcodes(products),
                 lambda d: {"products": catalog.products_with_backfilled_barcodes(products)}, out)


def retire_products(requests: DataFrame, products: DataFrame, bill_lines: DataFrame, purchases: DataFrame,
                    out: str | None = None) -> DataFrame:
    return store(catalog.retire_products(requests, products, bill_lines, purchases),
                 lambda d: {"products": catalog.apply_retirement(products, d, "product_id")}, out)


def retire_suppliers(requests: DataFrame, suppliers: DataFrame, purchases: DataFrame, out: str | None = None) -> DataFrame:
    return store(catalog.retire_suppliers(requests, suppliers, purchases),
                 lambda d: {"suppliers": catalog.apply_retirement(suppliers, d, "supplier_id")}, out)


def retire_customers(requests: DataFrame, customers: DataFrame, bills: DataFrame, out: str | None = None) -> DataFrame:
    return store(catalog.retire_customers(requests, customers, bills),
                 lambda d: {"customers": catalog.apply_retirement(customers, d, "customer_id")}, out)


def tenant_purge(purge: DataFrame, tables: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Writes every business table without the shops of ``purge``."""
    return store(catalog.tenant_purge(purge, tables), lambda d: {
        name: catalog.without_purged(tables[name], purge) for name in catalog.BUSINESS_TABLES}, out)


def file_counts(outcomes: DataFrame) -> DataFrame:
    """Rows of each uploaded file by what became of them."""
    return outcomes.groupBy("file_id", "action").agg(F.count("*").alias("rows"))


def import_stock_items(items: DataFrame, products: DataFrame, out: str | None = None) -> DataFrame:
    return store(imports.import_stock_items(items, products), lambda d: {
        "products": imports.products_after_stock_import(products, d), "file_counts": file_counts(d)}, out)


def import_supplier_ledgers(ledgers: DataFrame, suppliers: DataFrame, purchases: DataFrame, as_of: str,
                            out: str | None = None) -> DataFrame:
    """Merges supplier ledgers; opening balances become unpaid purchases dated ``as_of``."""
    return store(imports.import_supplier_ledgers(ledgers, suppliers, purchases), lambda d: {
        "suppliers": imports.suppliers_after_ledger_import(suppliers, d),
        "new_purchases": imports.opening_balance_purchases(d, as_of), "file_counts": file_counts(d)}, out)


def import_customer_ledgers(ledgers: DataFrame, customers: DataFrame, out: str | None = None) -> DataFrame:
    return store(imports.import_customer_ledgers(ledgers, customers), lambda d: {
        "customers": imports.customers_after_ledger_import(customers, d, ledgers), "file_counts": file_counts(d)}, out)


def import_products(rows: DataFrame, products: DataFrame, out: str | None = None) -> DataFrame:
    """Merges the rows of product workbooks into the catalog by barcode."""
    outcomes, merged = workbooks.import_products(rows, products)
    return store(outcomes, lambda d: {"products": merged, "file_counts": workbooks.import_counts(d)}, out)


def post_purchases(requests: DataFrame, suppliers: DataFrame, products: DataFrame, out: str | None = None) -> DataFrame:
    """Posts single-line purchases: raised stock, new costs and what was paid at once."""
    return store(purchasing.post_purchases(requests, suppliers, products), lambda d: {
        "new_purchases": purchasing.purchase_rows(d), "new_supplier_payments": purchasing.payment_rows(d),
        "products": purchasing.restocked(products, purchasing.single_line_accepted(d))}, out)


def post_purchase_bills(headers: DataFrame, lines: DataFrame, suppliers: DataFrame, products: DataFrame,
                        out: str | None = None) -> DataFrame:
    """Posts supplier bills of several lines, each as a whole or not at all."""
    outcomes, accepted = purchasing.post_purchase_bills(headers, lines, suppliers, products)
    return store(outcomes, lambda d: {
        "new_purchases": purchasing.bill_purchase_rows(accepted), "new_supplier_payments": purchasing.bill_payment_rows(accepted),
        "products": purchasing.restocked(products, accepted)}, out)


def amend_purchase_quantity(requests: DataFrame, purchases: DataFrame, products: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(purchasing.amend_purchase_quantity(requests, purchases, products), ["purchases", "products"], out)


def reverse_purchases(requests: DataFrame, purchases: DataFrame, payments: DataFrame, products: DataFrame,
                      out: str | None = None) -> DataFrame:
    return store_all(purchasing.reverse_purchases(requests, purchases, payments, products),
                     ["purchases", "supplier_payments", "products"], out)


def product_changes(requests: DataFrame, products: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(masters.product_changes(requests, products), ["products"], out)


def supplier_changes(requests: DataFrame, suppliers: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(masters.supplier_changes(requests, suppliers), ["suppliers"], out)


def customer_changes(requests: DataFrame, customers: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(masters.customer_changes(requests, customers), ["customers"], out)


def expense_changes(requests: DataFrame, expenses: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(masters.expense_changes(requests, expenses), ["expenses"], out)


def subscription_changes(requests: DataFrame, subscriptions: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(tenancy.subscription_changes(requests, subscriptions), ["subscriptions"], out)


def license_redeem(claims: DataFrame, keys: DataFrame, subscriptions: DataFrame, out: str | None = None) -> DataFrame:
    """Redeems licence codes: the codes become used and their periods start."""
    return store_all(tenancy.license_redeem(claims, keys, subscriptions), ["license_keys", "subscriptions"], out)


def tenant_changes(requests: DataFrame, tenants: DataFrame, out: str | None = None) -> DataFrame:
    return store_all(tenancy.tenant_changes(requests, tenants), ["tenants"], out)
