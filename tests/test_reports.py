"""Report jobs against their SQL statements, on the small tables and on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from bahikhata.plans import reports as R

from .conftest import assert_matches_sql

CASES = [
    (R.profit_loss, R.PROFIT_LOSS_SQL),
    (R.daily_net, R.DAILY_NET_SQL),
    (R.day_summary, R.DAY_SUMMARY_SQL),
    (R.payment_mode_summary, R.PAYMENT_MODE_SUMMARY_SQL),
    (R.collection_summary, R.COLLECTION_SUMMARY_SQL),
    (R.sales_by_period, R.SALES_BY_PERIOD_SQL),
    (R.purchases_by_period, R.PURCHASES_BY_PERIOD_SQL),
    (R.payments_by_period, R.PAYMENTS_BY_PERIOD_SQL),
    (R.purchase_totals, R.PURCHASE_TOTALS_SQL),
    (R.expenses_by_type, R.EXPENSES_BY_TYPE_SQL),
    (R.sales_report, R.SALES_REPORT_SQL),
    (R.sales_for_date, R.SALES_FOR_DATE_SQL),
    (R.expense_report, R.EXPENSE_REPORT_SQL),
    (R.customer_history, R.CUSTOMER_HISTORY_SQL),
    (R.purchase_report, R.PURCHASE_REPORT_SQL),
    (R.purchase_history, R.PURCHASE_HISTORY_SQL),
    (R.supplier_transactions, R.SUPPLIER_TRANSACTIONS_SQL),
    (R.pending_purchases, R.PENDING_PURCHASES_SQL),
    (R.supplier_payment_report, R.SUPPLIER_PAYMENT_REPORT_SQL),
    (R.master_list, R.MASTER_LIST_SQL),
    (R.supplier_ledger, R.SUPPLIER_LEDGER_SQL),
    (R.stock_valuation, R.STOCK_VALUATION_SQL),
    (R.low_stock, R.LOW_STOCK_SQL),
    (R.dashboard_kpis, R.DASHBOARD_KPIS_SQL),
    (R.customer_spend, R.CUSTOMER_SPEND_SQL),
    (R.usage_counts, R.USAGE_COUNTS_SQL),
    (R.top_products, R.TOP_PRODUCTS_SQL),
    (R.product_search, R.PRODUCT_SEARCH_SQL),
    (R.sellable_search, R.SELLABLE_SEARCH_SQL),
    (R.activity_feed, R.ACTIVITY_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)
