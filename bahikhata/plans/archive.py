"""The archive of documents by month: loading it, adding what was posted, and dated reports from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import dec, nz
from ..operators import reports
from ..session import scratch_path
from ..sources.archive import ARCHIVED, WHOLE, add_documents, read_documents
from ..sources.tables import Tables
from .changes import committed

AMOUNTS = {"bills": "grand_total", "bill_lines": "total", "purchases": "total_amount", "supplier_payments": "total_amount", "expenses": "amount"}


def holdings(spark: SparkSession, archive: str) -> DataFrame:
    """Rows and amounts that the archive holds of each table and month."""
    def held(name: str) -> DataFrame:
        return read_documents(spark, archive, name).groupBy("period").agg(
            F.count("*").alias("rows"), dec(F.sum(nz(AMOUNTS[name])), 20).alias("amount")).select(
            F.lit(name).alias("table_name"), "period", "rows", "amount")

    return reduce(DataFrame.unionByName, map(held, ARCHIVED))


def monthly_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Stores all documents of ``folder`` by month and returns what the archive then holds.

    Without a folder for the ``archive``, a new one below the session's checkpoint folder is used.
    """
    archive, t = archive or scratch_path(spark, "archive"), Tables(spark, folder)
    add_documents(archive, WHOLE, {name: getattr(t, name) for name in ARCHIVED})
    return holdings(spark, archive)


MONTHLY_ARCHIVE_SQL = """
WITH d AS (
  SELECT 'bills' AS table_name, strftime(bill_date, '%Y-%m') AS period, grand_total AS amount FROM bills
  UNION ALL SELECT 'bill_lines', (SELECT strftime(min(bill_date), '%Y-%m') FROM bills b WHERE b.tenant_id = l.tenant_id AND b.id = l.sale_id),
    total FROM bill_lines l
  UNION ALL SELECT 'purchases', strftime(purchase_date, '%Y-%m'), total_amount FROM purchases
  UNION ALL SELECT 'supplier_payments', strftime(payment_date, '%Y-%m'), total_amount FROM supplier_payments
  UNION ALL SELECT 'expenses', strftime(expense_date, '%Y-%m'), amount FROM expenses)
SELECT table_name, period, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount FROM d GROUP BY 1, 2
"""


def archive_posted(spark: SparkSession, run: str, archive: str, load: str) -> None:
    """Adds the documents that a finished posting run stored below ``run``; adding a ``load`` again does not double them."""
    tables = committed(spark, run)
    add_documents(archive, load, {name: tables[f"new_{name}"] for name in ARCHIVED if f"new_{name}" in tables})


def archived_sales(spark: SparkSession, archive: str, sd: str, ed: str) -> DataFrame:
    """The sales report from ``sd`` to ``ed``, read from the months of these days alone."""
    return reports.sales_report(read_documents(spark, archive, "bills", sd[:7], ed[:7]), sd, ed)
