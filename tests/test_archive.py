"""The archive by month: what it holds, what a month reads, and loads that are repeated or added."""

import pytest

from bahikhata.plans import archive, changes, reports
from bahikhata.sources.archive import WHOLE, add_documents, read_documents
from bahikhata.sources.tables import Tables

from .conftest import assert_matches_sql, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_holds_every_row_once(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    for _ in range(2):
        assert_matches_sql(archive.monthly_archive(spark, folder, str(tmp_path)), folder, archive.MONTHLY_ARCHIVE_SQL)


def test_a_month_is_replaced_alone_and_reports_read_their_months(spark, small_dir, tmp_path):
    t, out = Tables(spark, small_dir), str(tmp_path)
    archive.monthly_archive(spark, small_dir, out)
    before = {r.period: r.rows for r in archive.holdings(spark, out).where("table_name = 'bills'").collect()}
    add_documents(out, WHOLE, {"bills": t.bills.where("bill_date between '2024-03-01' and '2024-03-05'")})
    after = {r.period: r.rows for r in archive.holdings(spark, out).where("table_name = 'bills'").collect()}
    assert after.pop("2024-03") < before.pop("2024-03") and after == before
    got = archive.archived_sales(spark, out, "2024-04-10", "2024-05-09")
    assert spark_rows(got) == spark_rows(reports.sales_report(spark, small_dir, sd="2024-04-10", ed="2024-05-09"))
    april = read_documents(spark, out, "bills", "2024-04", "2024-04")
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and "2024-04" in plan


def test_posted_documents_are_added_once(spark, small_dir, tmp_path):
    t, out, run = Tables(spark, small_dir), str(tmp_path / "archive"), str(tmp_path / "run")
    archive.monthly_archive(spark, small_dir, out)
    changes.post_documents(t.carts, t.supplier_bills, t.products, t.suppliers, t.customers, run)
    for _ in range(2):
        archive.archive_posted(spark, run, out, "day 1")
    posted = changes.committed(spark, run)
    for name in ("bills", "bill_lines", "purchases", "supplier_payments"):
        assert read_documents(spark, out, name).count() == getattr(t, name).count() + posted[f"new_{name}"].count()
    assert read_documents(spark, out, "bill_lines").where("period is null").count() <= t.bill_lines.count() // 20
