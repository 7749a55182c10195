"""Report jobs: read a folder of tables, run one report for every shop.

Each job is ``job(spark, folder, **params) -> DataFrame``. The default
parameters are the standard report periods: the first quarter of 2024 for
listings and tender summaries, the year 2024 for profit and loss, 2023-2024
for period breakdowns, 15 March 2024 for day views and 31 December 2024 as
the as-of date.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(as views named like the tables); the test suite checks every job against
its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feeds, reports
from ..functions.text import sql_ustrip
from ..sources.tables import Tables

Q1_START, Q1_END = "2024-01-01", "2024-03-31"
YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
PERIODS_START, PERIODS_END = "2023-01-01", "2024-12-31"
DAY = "2024-03-15"
AS_OF = "2024-12-31"


def profit_loss(spark: SparkSession, folder: str, sd=YEAR_START, ed=YEAR_END) -> DataFrame:
    t = Tables(spark, folder)
    return reports.profit_loss(t.tenants, t.bills, t.purchases, t.expenses, sd, ed)


PROFIT_LOSS_SQL = """
WITH f AS (
  SELECT tenant_id, coalesce(grand_total, 0) s, 0 p, 0 e FROM bills
   WHERE bill_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  UNION ALL
  SELECT tenant_id, 0, coalesce(total_amount, 0), 0 FROM purchases
   WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  UNION ALL
  SELECT tenant_id, 0, 0, coalesce(amount, 0) FROM expenses
   WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
a AS (SELECT tenant_id, sum(s) s, sum(p) p, sum(e) e FROM f GROUP BY tenant_id)
SELECT t.id AS tenant_id,
       CAST(coalesce(a.s, 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(a.p, 0) AS DECIMAL(18,2)) AS purchases,
       CAST(coalesce(a.e, 0) AS DECIMAL(18,2)) AS expenses,
       CAST(coalesce(a.s, 0) - coalesce(a.p, 0) - coalesce(a.e, 0) AS DECIMAL(18,2)) AS net_profit
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def daily_net(spark: SparkSession, folder: str, day=DAY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.daily_net(t.tenants, t.bills, t.purchases, t.expenses, day)


DAILY_NET_SQL = """
WITH f AS (
  SELECT tenant_id, coalesce(grand_total, 0) s, 0 p, 0 e FROM bills WHERE bill_date = DATE '2024-03-15'
  UNION ALL SELECT tenant_id, 0, coalesce(total_amount, 0), 0 FROM purchases WHERE purchase_date = DATE '2024-03-15'
  UNION ALL SELECT tenant_id, 0, 0, coalesce(amount, 0) FROM expenses WHERE expense_date = DATE '2024-03-15'),
a AS (SELECT tenant_id, sum(s) s, sum(p) p, sum(e) e FROM f GROUP BY tenant_id)
SELECT t.id AS tenant_id,
       CAST(coalesce(a.s, 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(a.p, 0) AS DECIMAL(18,2)) AS purchases,
       CAST(coalesce(a.e, 0) AS DECIMAL(18,2)) AS expenses,
       CAST(coalesce(a.s, 0) - coalesce(a.p, 0) - coalesce(a.e, 0) AS DECIMAL(18,2)) AS net
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def day_summary(spark: SparkSession, folder: str, day=DAY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.day_summary(t.tenants, t.bills, t.purchases, t.supplier_payments, day)


DAY_SUMMARY_SQL = """
WITH b AS (SELECT tenant_id, sum(coalesce(grand_total,0)) st, sum(coalesce(cash_amount,0)) sc,
                  sum(coalesce(upi_amount,0)) su FROM bills WHERE bill_date = DATE '2024-03-15' GROUP BY 1),
p AS (SELECT tenant_id, sum(coalesce(total_amount,0)) pt FROM purchases
      WHERE purchase_date = DATE '2024-03-15' GROUP BY 1),
y AS (SELECT tenant_id, sum(coalesce(cash_amount,0)) pc, sum(coalesce(upi_amount,0)) pu
      FROM supplier_payments WHERE payment_date = DATE '2024-03-15' GROUP BY 1)
SELECT t.id AS tenant_id,
  CAST(coalesce(st,0) AS DECIMAL(18,2)) sales_total, CAST(coalesce(sc,0) AS DECIMAL(18,2)) sales_cash,
  CAST(coalesce(su,0) AS DECIMAL(18,2)) sales_upi, CAST(coalesce(pt,0) AS DECIMAL(18,2)) purchases_total,
  CAST(coalesce(pc,0) AS DECIMAL(18,2)) payments_cash, CAST(coalesce(pu,0) AS DECIMAL(18,2)) payments_upi
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN b ON b.tenant_id = t.id
LEFT JOIN p ON p.tenant_id = t.id LEFT JOIN y ON y.tenant_id = t.id
"""


def payment_mode_summary(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    t = Tables(spark, folder)
    return reports.payment_mode_summary(t.tenants, t.bills, sd, ed)


PAYMENT_MODE_SUMMARY_SQL = """
WITH a AS (
  SELECT tenant_id,
    sum(CASE WHEN payment_mode = 'Cash' THEN coalesce(grand_total,0) ELSE 0 END) cash,
    sum(CASE WHEN payment_mode = 'UPI' THEN coalesce(grand_total,0) ELSE 0 END) upi,
    sum(CASE WHEN payment_mode = 'Card' THEN coalesce(grand_total,0) ELSE 0 END) card,
    sum(CASE WHEN payment_mode = 'Mixed' THEN coalesce(grand_total,0) ELSE 0 END) mixed,
    sum(coalesce(grand_total,0)) total, count(*) bills
  FROM bills WHERE bill_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY tenant_id)
SELECT t.id AS tenant_id,
  CAST(coalesce(cash,0) AS DECIMAL(18,2)) cash, CAST(coalesce(upi,0) AS DECIMAL(18,2)) upi,
  CAST(coalesce(card,0) AS DECIMAL(18,2)) card, CAST(coalesce(mixed,0) AS DECIMAL(18,2)) mixed,
  CAST(coalesce(total,0) AS DECIMAL(18,2)) total, CAST(coalesce(bills,0) AS BIGINT) bills
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def collection_summary(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    t = Tables(spark, folder)
    return reports.collection_summary(t.tenants, t.bills, sd, ed)


COLLECTION_SUMMARY_SQL = """
WITH a AS (
  SELECT tenant_id, sum(coalesce(cash_amount,0)) cash, sum(coalesce(upi_amount,0)) upi,
    sum(CASE WHEN payment_mode = 'Card' THEN coalesce(grand_total,0) ELSE 0 END) card,
    sum(coalesce(grand_total,0)) total
  FROM bills WHERE bill_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY tenant_id)
SELECT t.id AS tenant_id,
  CAST(coalesce(cash,0) AS DECIMAL(18,2)) cash, CAST(coalesce(upi,0) AS DECIMAL(18,2)) upi,
  CAST(coalesce(card,0) AS DECIMAL(18,2)) card, CAST(coalesce(total,0) AS DECIMAL(18,2)) total
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def sales_by_period(spark: SparkSession, folder: str, sd=PERIODS_START, ed=PERIODS_END,
                    view: str = "month") -> DataFrame:
    """Sales per shop and month (or day): cash and UPI received, total, bills."""
    return reports.sales_by_period(Tables(spark, folder).bills, sd, ed, view)


SALES_BY_PERIOD_SQL = """
SELECT tenant_id, strftime(bill_date, '%Y-%m') AS period,
  CAST(sum(coalesce(cash_amount,0)) AS DECIMAL(18,2)) cash_received,
  CAST(sum(coalesce(upi_amount,0)) AS DECIMAL(18,2)) upi_received,
  CAST(sum(coalesce(grand_total,0)) AS DECIMAL(18,2)) total_sales, count(*) AS bills
FROM bills WHERE bill_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
"""


def purchases_by_period(spark: SparkSession, folder: str, sd=PERIODS_START, ed=PERIODS_END,
                        view: str = "month") -> DataFrame:
    """Purchases per shop and month (or day): purchased, paid, balance, entries."""
    return reports.purchases_by_period(Tables(spark, folder).purchases, sd, ed, view)


PURCHASES_BY_PERIOD_SQL = """
SELECT tenant_id, strftime(purchase_date, '%Y-%m') AS period,
  CAST(sum(coalesce(total_amount,0)) AS DECIMAL(18,2)) total_purchase,
  CAST(sum(coalesce(paid_amount,0)) AS DECIMAL(18,2)) paid,
  CAST(sum(coalesce(total_amount,0)) - sum(coalesce(paid_amount,0)) AS DECIMAL(18,2)) balance,
  count(*) AS entries
FROM purchases WHERE purchase_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
"""


def payments_by_period(spark: SparkSession, folder: str, sd=PERIODS_START, ed=PERIODS_END,
                       view: str = "month") -> DataFrame:
    """Supplier payments per shop and month (or day): cash, UPI, total, count."""
    return reports.payments_by_period(Tables(spark, folder).supplier_payments, sd, ed, view)


PAYMENTS_BY_PERIOD_SQL = """
SELECT tenant_id, strftime(payment_date, '%Y-%m') AS period,
  CAST(sum(coalesce(cash_amount,0)) AS DECIMAL(18,2)) cash_paid,
  CAST(sum(coalesce(upi_amount,0)) AS DECIMAL(18,2)) upi_paid,
  CAST(sum(coalesce(total_amount,0)) AS DECIMAL(18,2)) total,
  count(total_amount) AS payments
FROM supplier_payments WHERE payment_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
"""


def purchase_totals(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    """Purchased, paid and due per shop over a range."""
    t = Tables(spark, folder)
    return reports.purchase_totals(t.tenants, t.purchases, sd, ed)


PURCHASE_TOTALS_SQL = """
WITH a AS (SELECT tenant_id, sum(coalesce(total_amount,0)) pu, sum(coalesce(paid_amount,0)) pd
           FROM purchases WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY 1)
SELECT t.id AS tenant_id, CAST(coalesce(pu,0) AS DECIMAL(18,2)) purchased,
  CAST(coalesce(pd,0) AS DECIMAL(18,2)) paid, CAST(coalesce(pu,0) - coalesce(pd,0) AS DECIMAL(18,2)) due
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def expenses_by_type(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    return reports.expenses_by_type(Tables(spark, folder).expenses, sd, ed)


EXPENSES_BY_TYPE_SQL = """
WITH e AS (SELECT * FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
ty AS (SELECT tenant_id, expense_type, CAST(sum(coalesce(amount,0)) AS DECIMAL(18,2)) amount
       FROM e WHERE expense_type IS NOT NULL GROUP BY 1, 2)
SELECT tenant_id, expense_type, false AS is_total, amount,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY amount DESC, expense_type) AS INTEGER) AS position
FROM ty
UNION ALL
SELECT tenant_id, NULL, true, CAST(sum(coalesce(amount,0)) AS DECIMAL(18,2)), NULL FROM e GROUP BY tenant_id
"""


def sales_report(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    """Bills in a range with buyer, mode and money columns, newest first."""
    return reports.sales_report(Tables(spark, folder).bills, sd, ed)


SALES_REPORT_SQL = """
SELECT id AS bill_id, tenant_id, bill_number, bill_date, customer_name, customer_mobile, payment_mode,
  subtotal, discount, gst, grand_total, cash_amount, upi_amount,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY bill_date DESC, bill_number DESC, id) AS INTEGER)
    AS position
FROM bills WHERE bill_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def sales_for_date(spark: SparkSession, folder: str, day=DAY) -> DataFrame:
    """One day's bills per shop, newest bill number first."""
    return reports.sales_for_date(Tables(spark, folder).bills, day)


SALES_FOR_DATE_SQL = """
SELECT id AS bill_id, tenant_id, bill_number, customer_name, payment_mode, cash_amount, upi_amount,
  grand_total,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY bill_number DESC, id) AS INTEGER) AS position
FROM bills WHERE bill_date = DATE '2024-03-15'
"""


def expense_report(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    """Every shop's expenses in a range, newest first."""
    return reports.expense_report(Tables(spark, folder).expenses, sd, ed)


EXPENSE_REPORT_SQL = """
SELECT id AS expense_id, tenant_id, expense_date, expense_type, amount, remarks,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY expense_date DESC, id) AS INTEGER) AS position
FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.customer_history(t.customers, t.bills)


CUSTOMER_HISTORY_SQL = """
SELECT c.id AS customer_id, c.tenant_id, c.mobile, b.id AS bill_id, b.bill_number, b.bill_date,
  b.payment_mode, b.subtotal, b.discount, b.gst, b.grand_total
FROM customers c JOIN bills b ON b.tenant_id = c.tenant_id AND b.customer_mobile = c.mobile
WHERE c.mobile IS NOT NULL AND c.mobile <> ''
"""


def purchase_report(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    """Purchase lines in a range with supplier and product names, newest first."""
    t = Tables(spark, folder)
    return reports.purchase_report(t.purchases, t.suppliers, t.products, sd, ed)


PURCHASE_REPORT_SQL = """
SELECT p.id AS purchase_id, p.tenant_id, p.purchase_date, s.name AS supplier,
  coalesce(pr.name, 'Opening Balance') AS product, p.quantity, p.total_amount, p.paid_amount,
  CAST(row_number() OVER (PARTITION BY p.tenant_id ORDER BY p.purchase_date DESC, p.id) AS INTEGER) AS position
FROM purchases p
LEFT JOIN suppliers s ON s.tenant_id = p.tenant_id AND s.id = p.supplier_id
LEFT JOIN products pr ON pr.tenant_id = p.tenant_id AND pr.id = p.product_id
WHERE p.purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def purchase_history(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END,
                     supplier_id: str | None = None) -> DataFrame:
    """Purchase lines in a range with all stored columns and supplier and product names."""
    t = Tables(spark, folder)
    return reports.purchase_history(t.purchases, t.suppliers, t.products, sd, ed, supplier_id)


PURCHASE_HISTORY_SQL = """
SELECT p.id AS purchase_id, p.tenant_id, p.purchase_date, p.supplier_id, p.product_id, p.quantity,
  p.purchase_price, p.discount, p.gst, p.transport, p.total_amount, p.paid_amount, p.bill_photo_path,
  p.bill_number, s.name AS supplier_name, pr.name AS product_name
FROM purchases p
LEFT JOIN suppliers s ON s.tenant_id = p.tenant_id AND s.id = p.supplier_id
LEFT JOIN products pr ON pr.tenant_id = p.tenant_id AND pr.id = p.product_id
WHERE p.purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def supplier_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.supplier_transactions(t.purchases, t.products)


SUPPLIER_TRANSACTIONS_SQL = """
SELECT p.id AS purchase_id, p.tenant_id, p.supplier_id, p.purchase_date,
  coalesce(pr.name, 'Opening Balance') AS product, p.quantity, p.total_amount, p.paid_amount,
  CAST(coalesce(p.total_amount,0) - coalesce(p.paid_amount,0) AS DECIMAL(13,2)) AS balance,
  CASE WHEN coalesce(p.total_amount,0) - coalesce(p.paid_amount,0) <= 0.005 THEN 'Paid'
       ELSE 'Pending/Partial' END AS status
FROM purchases p LEFT JOIN products pr ON pr.tenant_id = p.tenant_id AND pr.id = p.product_id
WHERE p.supplier_id IS NOT NULL
"""


def pending_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines that still owe money to their supplier."""
    t = Tables(spark, folder)
    return reports.pending_purchases(t.purchases, t.products)


PENDING_PURCHASES_SQL = """
SELECT p.id AS purchase_id, p.tenant_id, p.supplier_id, p.purchase_date,
  coalesce(pr.name, 'Opening Balance') AS product, p.quantity, p.total_amount, p.paid_amount,
  CAST(coalesce(p.total_amount,0) - coalesce(p.paid_amount,0) AS DECIMAL(13,2)) AS balance
FROM purchases p LEFT JOIN products pr ON pr.tenant_id = p.tenant_id AND pr.id = p.product_id
WHERE p.supplier_id IS NOT NULL AND coalesce(p.total_amount,0) - coalesce(p.paid_amount,0) > 0.005
"""


def supplier_payment_report(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END) -> DataFrame:
    """Supplier payments in a range with supplier names and tender split."""
    t = Tables(spark, folder)
    return reports.supplier_payment_report(t.supplier_payments, t.suppliers, sd, ed)


SUPPLIER_PAYMENT_REPORT_SQL = """
SELECT y.id AS payment_id, y.tenant_id, y.payment_date, s.name AS supplier, y.cash_amount, y.upi_amount,
  y.total_amount,
  CAST(row_number() OVER (PARTITION BY y.tenant_id ORDER BY y.payment_date DESC, y.id) AS INTEGER) AS position
FROM supplier_payments y LEFT JOIN suppliers s ON s.tenant_id = y.tenant_id AND s.id = y.supplier_id
WHERE y.payment_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def master_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.master_list(t.products, t.suppliers, t.customers)


MASTER_LIST_SQL = """
WITH m AS (
  SELECT tenant_id, 'product' AS kind, id AS entity_id, name, CAST(NULL AS VARCHAR) AS mobile
    FROM products WHERE is_active
  UNION ALL SELECT tenant_id, 'supplier', id, name, mobile FROM suppliers WHERE is_active
  UNION ALL SELECT tenant_id, 'customer', id, name, mobile FROM customers WHERE is_active)
SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id, kind ORDER BY name, entity_id) AS INTEGER) AS position
FROM m
"""


def supplier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.supplier_ledger(t.suppliers, t.purchases)


SUPPLIER_LEDGER_SQL = """
WITH a AS (SELECT tenant_id, supplier_id, sum(coalesce(total_amount,0)) tp, sum(coalesce(paid_amount,0)) pd
           FROM purchases WHERE supplier_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT s.id AS supplier_id, s.tenant_id, s.name,
        CAST(coalesce(tp,0) AS DECIMAL(18,2)) total_purchased, CAST(coalesce(pd,0) AS DECIMAL(18,2)) total_paid,
        CAST(coalesce(tp,0) - coalesce(pd,0) AS DECIMAL(18,2)) balance_due
      FROM suppliers s LEFT JOIN a ON a.tenant_id = s.tenant_id AND a.supplier_id = s.id)
SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY balance_due DESC, supplier_id) AS INTEGER)
  AS position FROM l
"""


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.stock_valuation(t.tenants, t.products)


STOCK_VALUATION_SQL = """
WITH a AS (SELECT tenant_id,
    round(sum(coalesce(opening_stock,0) * coalesce(purchase_price,0)), 2) c,
    round(sum(coalesce(opening_stock,0) * coalesce(selling_price,0)), 2) v
  FROM products WHERE is_active GROUP BY 1)
SELECT t.id AS tenant_id, CAST(coalesce(c,0) AS DECIMAL(20,2)) at_cost, CAST(coalesce(v,0) AS DECIMAL(20,2)) at_price,
  CAST(coalesce(v,0) - coalesce(c,0) AS DECIMAL(20,2)) potential_profit
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN a ON a.tenant_id = t.id
"""


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop's active products at or below their minimum stock."""
    return reports.low_stock(Tables(spark, folder).products)


LOW_STOCK_SQL = """
SELECT id AS product_id, tenant_id, name, category, brand, unit, opening_stock, minimum_stock
FROM products WHERE is_active AND opening_stock IS NOT NULL AND minimum_stock IS NOT NULL
  AND opening_stock <= minimum_stock
"""


def dashboard_kpis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return reports.dashboard_kpis(t.tenants, t.products, t.suppliers, t.customers, t.bills, t.expenses, as_of)


DASHBOARD_KPIS_SQL = """
WITH p AS (SELECT tenant_id, count(*) FILTER (WHERE is_active) n,
             round(sum(CASE WHEN is_active THEN coalesce(opening_stock,0) * coalesce(purchase_price,0) END), 2) v,
             count(*) FILTER (WHERE is_active AND opening_stock IS NOT NULL AND minimum_stock IS NOT NULL
                              AND opening_stock <= minimum_stock) low
           FROM products GROUP BY 1),
s AS (SELECT tenant_id, count(*) FILTER (WHERE is_active) n FROM suppliers GROUP BY 1),
c AS (SELECT tenant_id, count(*) FILTER (WHERE is_active) n FROM customers GROUP BY 1),
b AS (SELECT tenant_id, sum(coalesce(grand_total,0)) x FROM bills
      WHERE bill_date BETWEEN DATE '2000-01-01' AND DATE '2024-12-31' GROUP BY 1),
e AS (SELECT tenant_id, sum(coalesce(amount,0)) x FROM expenses
      WHERE expense_date BETWEEN DATE '2000-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT t.id AS tenant_id, CAST(coalesce(p.n,0) AS BIGINT) products, CAST(coalesce(s.n,0) AS BIGINT) suppliers,
  CAST(coalesce(c.n,0) AS BIGINT) customers, CAST(coalesce(b.x,0) AS DECIMAL(18,2)) sales,
  CAST(coalesce(e.x,0) AS DECIMAL(18,2)) expenses, CAST(coalesce(p.v,0) AS DECIMAL(20,2)) stock_at_cost,
  CAST(coalesce(p.low,0) AS BIGINT) low_stock
FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN p ON p.tenant_id = t.id LEFT JOIN s ON s.tenant_id = t.id
LEFT JOIN c ON c.tenant_id = t.id LEFT JOIN b ON b.tenant_id = t.id LEFT JOIN e ON e.tenant_id = t.id
"""


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_spend(Tables(spark, folder).bills)


CUSTOMER_SPEND_SQL = """
SELECT tenant_id, customer_mobile, count(*) AS bills,
  CAST(sum(coalesce(grand_total,0)) AS DECIMAL(18,2)) AS total_spent
FROM bills GROUP BY 1, 2
"""


def usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.usage_counts(t.products, t.suppliers, t.customers, t.bill_lines, t.purchases, t.bills)


USAGE_COUNTS_SQL = f"""
WITH lp AS (SELECT tenant_id, product_id k, count(*) n FROM bill_lines WHERE product_id IS NOT NULL GROUP BY 1, 2),
pp AS (SELECT tenant_id, product_id k, count(*) n FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2),
ps AS (SELECT tenant_id, supplier_id k, count(*) n FROM purchases WHERE supplier_id IS NOT NULL GROUP BY 1, 2),
bm AS (SELECT tenant_id, customer_mobile k, count(*) n FROM bills WHERE customer_mobile IS NOT NULL GROUP BY 1, 2),
u AS (
  SELECT p.tenant_id, 'product' kind, p.id entity_id, coalesce(lp.n,0) sale_lines, coalesce(pp.n,0) purchases
  FROM products p LEFT JOIN lp ON lp.tenant_id = p.tenant_id AND lp.k = p.id
  LEFT JOIN pp ON pp.tenant_id = p.tenant_id AND pp.k = p.id
  UNION ALL
  SELECT s.tenant_id, 'supplier', s.id, 0, coalesce(ps.n,0)
  FROM suppliers s LEFT JOIN ps ON ps.tenant_id = s.tenant_id AND ps.k = s.id
  UNION ALL
  SELECT c.tenant_id, 'customer', c.id,
    CASE WHEN {sql_ustrip('c.mobile')} <> ''
         THEN coalesce(bm.n,0) ELSE 0 END, 0
  FROM customers c LEFT JOIN bm ON bm.tenant_id = c.tenant_id AND bm.k = c.mobile)
SELECT tenant_id, kind, entity_id, CAST(sale_lines AS BIGINT) sale_lines, CAST(purchases AS BIGINT) purchases,
  sale_lines + purchases > 0 AS in_use FROM u
"""


def top_products(spark: SparkSession, folder: str, sd=Q1_START, ed=Q1_END, n: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_products(t.bills, t.bill_lines, t.products, sd, ed, n)


TOP_PRODUCTS_SQL = """
WITH l AS (SELECT l.tenant_id, l.product_id, sum(coalesce(l.quantity,0)) q, sum(coalesce(l.total,0)) r
           FROM bill_lines l WHERE l.product_id IS NOT NULL AND EXISTS (
             SELECT 1 FROM bills b WHERE b.tenant_id = l.tenant_id AND b.id = l.sale_id
               AND b.bill_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY r DESC, product_id) rk FROM l)
SELECT r.tenant_id, CAST(rk AS INTEGER) AS rank, r.product_id, p.name AS product,
  CAST(q AS DECIMAL(18,2)) qty_sold, CAST(r.r AS DECIMAL(18,2)) revenue
FROM r LEFT JOIN products p ON p.tenant_id = r.tenant_id AND p.id = r.product_id WHERE rk <= 10
"""


def product_search(spark: SparkSession, folder: str, term: str = "café|dal") -> DataFrame:
    return reports.product_search(Tables(spark, folder).products, term)


PRODUCT_SEARCH_SQL = """
SELECT id AS product_id, tenant_id, name, category, is_active FROM products
WHERE regexp_matches(name, 'café|dal', 'i') OR regexp_matches(coalesce(category, ''), 'café|dal', 'i')
"""


def sellable_search(spark: SparkSession, folder: str, term: str = "oil|ghee") -> DataFrame:
    return reports.sellable_search(Tables(spark, folder).products, term)


SELLABLE_SEARCH_SQL = """
SELECT id AS product_id, tenant_id, name, barcode, selling_price, gst, opening_stock, default_discount
FROM products WHERE is_active AND opening_stock > 0 AND regexp_matches(name, 'oil|ghee', 'i')
"""


def activity_feed(spark: SparkSession, folder: str, day=DAY) -> DataFrame:
    t = Tables(spark, folder)
    return feeds.activity_feed(t.tenants, t.bills, t.purchases, t.suppliers, t.products, t.expenses, day)


ACTIVITY_FEED_SQL = """
WITH shops AS (SELECT DISTINCT id AS tenant_id FROM tenants WHERE coalesce(feed_enabled, false)),
tot AS (
  SELECT s.tenant_id,
    (SELECT coalesce(sum(coalesce(grand_total,0)),0) FROM bills b
      WHERE b.tenant_id = s.tenant_id AND bill_date = DATE '2024-03-15') sa,
    (SELECT coalesce(sum(coalesce(total_amount,0)),0) FROM purchases p
      WHERE p.tenant_id = s.tenant_id AND purchase_date = DATE '2024-03-15') pu,
    (SELECT coalesce(sum(coalesce(amount,0)),0) FROM expenses e
      WHERE e.tenant_id = s.tenant_id AND expense_date = DATE '2024-03-15') ex
  FROM shops s)
SELECT tenant_id, 'totals' section, 1 position, 'Total Sales' item, NULL party, NULL mode,
  CAST(NULL AS DECIMAL(12,2)) quantity, CAST(sa AS DECIMAL(18,2)) amount FROM tot
UNION ALL SELECT tenant_id, 'totals', 2, 'Total Purchases', NULL, NULL, NULL, CAST(pu AS DECIMAL(18,2)) FROM tot
UNION ALL SELECT tenant_id, 'totals', 3, 'Total Expenses', NULL, NULL, NULL, CAST(ex AS DECIMAL(18,2)) FROM tot
UNION ALL
SELECT b.tenant_id, 'sales', CAST(row_number() OVER (PARTITION BY b.tenant_id ORDER BY bill_number DESC, id) AS INTEGER),
  bill_number, customer_name, payment_mode, NULL, CAST(grand_total AS DECIMAL(18,2))
FROM bills b JOIN shops s ON s.tenant_id = b.tenant_id WHERE bill_date = DATE '2024-03-15'
UNION ALL
SELECT p.tenant_id, 'purchases', CAST(row_number() OVER (PARTITION BY p.tenant_id ORDER BY p.id DESC) AS INTEGER),
  coalesce(pr.name, ''), coalesce(su.name, ''), NULL, p.quantity, CAST(p.total_amount AS DECIMAL(18,2))
FROM purchases p JOIN shops s ON s.tenant_id = p.tenant_id
LEFT JOIN products pr ON pr.tenant_id = p.tenant_id AND pr.id = p.product_id
LEFT JOIN suppliers su ON su.tenant_id = p.tenant_id AND su.id = p.supplier_id
WHERE p.purchase_date = DATE '2024-03-15'
UNION ALL
SELECT e.tenant_id, 'expenses', CAST(row_number() OVER (PARTITION BY e.tenant_id ORDER BY e.id) AS INTEGER),
  expense_type, remarks, NULL, NULL, CAST(amount AS DECIMAL(18,2))
FROM expenses e JOIN shops s ON s.tenant_id = e.tenant_id WHERE e.expense_date = DATE '2024-03-15'
"""
