"""Accounting-export import jobs: staging, quarantine, merges and counts.

XML cannot be stated in SQL over the tables, so these jobs are tested
against a direct reading of each document with the standard library.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import imports
from ..sources import tally
from ..sources.tables import Tables
from . import changes

#: Date of the purchases that record imported opening balances.
OPENING_DATE = "2024-12-31"

STOCK_COLUMNS = ["file_id", "tenant_id", "item_no", "name", "unit", "opening_stock", "purchase_price",
                 "selling_price", "gst", "warnings"]
LEDGER_COLUMNS = ["file_id", "tenant_id", "kind", "item_no", "name", "mobile", "address", "gst_number",
                  "opening_balance"]


def _parsed(spark: SparkSession, folder: str, kinds: list[str] | None = None) -> DataFrame:
    """Parsed uploads of ``kinds``, or of all kinds."""
    files = Tables(spark, folder).tally_files
    return tally.parse_uploads(files if kinds is None else files.where(F.col("kind").isin(kinds)))


def parse_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows of every stock-item export: parsed quantity, cost, price, tax rate and warnings."""
    return tally.stock_items(_parsed(spark, folder, [tally.STOCK_KIND])).select(*STOCK_COLUMNS)


def parse_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows of every supplier and customer ledger export: mobile, address, tax id, balance."""
    return tally.ledgers(_parsed(spark, folder, tally.LEDGER_KINDS)).select(*LEDGER_COLUMNS)


def import_file_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that cannot be imported: malformed XML or no items of their kind."""
    return tally.file_errors(_parsed(spark, folder))


def import_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = changes.import_stock_items(tally.stock_items(_parsed(spark, folder, [tally.STOCK_KIND])), t.products)
    return out.drop("uploaded_at")


def import_supplier_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ledgers = tally.ledgers(_parsed(spark, folder, [tally.SUPPLIER_KIND]))
    out = changes.import_supplier_ledgers(ledgers, t.suppliers, t.purchases, OPENING_DATE)
    return out.select("file_id", "item_no", "tenant_id", "action",
                      F.when(F.col("action") == "updated", F.col("supplier_id")).alias("supplier_id"), "opening_balance_added")


def import_customer_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return changes.import_customer_ledgers(tally.ledgers(_parsed(spark, folder, [tally.CUSTOMER_KIND])), t.customers)


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of one import job over every upload.

    The parsed documents feed five branches, so they are persisted once
    (a lost block is re-parsed; parsing is deterministic).
    """
    t = Tables(spark, folder)
    parsed = _parsed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    staged_ledgers = tally.ledgers(parsed)
    stock_out = imports.import_stock_items(tally.stock_items(parsed), t.products)
    supplier_out = imports.import_supplier_ledgers(staged_ledgers, t.suppliers, t.purchases)
    customer_out = imports.import_customer_ledgers(staged_ledgers, t.customers)
    return imports.import_summary(t.tally_files, parsed, stock_out, supplier_out, customer_out, staged_ledgers)
