"""Books for the accountant: every shop's trial balance and the value of its stock by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounting
from ..sources.tables import Tables


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounting.trial_balance(t.bills, t.purchases, t.supplier_payments, t.expenses)


TRIAL_BALANCE_SQL = """
WITH b AS (SELECT tenant_id t, date_trunc('month', bill_date) m, coalesce(cash_amount, 0) c, coalesce(upi_amount, 0) u,
             coalesce(grand_total, 0) g, coalesce(gst, 0) x FROM bills),
p AS (SELECT tenant_id t, date_trunc('month', purchase_date) m, coalesce(total_amount, 0) a FROM purchases),
s AS (SELECT tenant_id t, date_trunc('month', payment_date) m, coalesce(cash_amount, 0) c, coalesce(upi_amount, 0) u FROM supplier_payments),
e AS (SELECT tenant_id t, date_trunc('month', expense_date) m, coalesce(amount, 0) a FROM expenses),
j AS (SELECT t, m, 'cash' k, c d, 0 h FROM b UNION ALL SELECT t, m, 'upi', u, 0 FROM b UNION ALL SELECT t, m, 'receivable', g - c - u, 0 FROM b
  UNION ALL SELECT t, m, 'tax', 0, x FROM b UNION ALL SELECT t, m, 'sales', 0, g - x FROM b
  UNION ALL SELECT t, m, 'purchases', a, 0 FROM p UNION ALL SELECT t, m, 'payable', 0, a FROM p
  UNION ALL SELECT t, m, 'payable', c + u, 0 FROM s UNION ALL SELECT t, m, 'cash', 0, c FROM s UNION ALL SELECT t, m, 'upi', 0, u FROM s
  UNION ALL SELECT t, m, 'expenses', a, 0 FROM e UNION ALL SELECT t, m, 'cash', 0, a FROM e),
r AS (SELECT t, unnest(range(min(m)::TIMESTAMP, max(m)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m FROM j GROUP BY t),
k AS (SELECT DISTINCT k FROM (VALUES ('cash'), ('upi'), ('receivable'), ('sales'), ('tax'), ('purchases'), ('payable'), ('expenses')) AS a(k)),
g AS (SELECT r.t, r.m, k.k, coalesce(sum(j.d), 0) d, coalesce(sum(j.h), 0) h
      FROM r CROSS JOIN k LEFT JOIN j ON j.t = r.t AND j.m = r.m AND j.k = k.k GROUP BY 1, 2, 3)
SELECT t AS tenant_id, strftime(m, '%Y-%m') AS period, k AS account, CAST(d AS DECIMAL(20,2)) AS debit, CAST(h AS DECIMAL(20,2)) AS credit,
  CAST(sum(d - h) OVER (PARTITION BY t, k ORDER BY m) AS DECIMAL(22,2)) AS balance
FROM g
"""


def month_end_stock_value(spark: SparkSession, folder: str, first: str = "2023-01-01", months: int = 24) -> DataFrame:
    t = Tables(spark, folder)
    return accounting.month_end_stock_value(t.tenants, t.products, t.bill_lines, t.bills, t.purchases, first, months)


MONTH_END_STOCK_VALUE_SQL = """
WITH m AS (SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS m),
g AS (SELECT p.*, m.m, CAST(last_day(m.m) AS DATE) AS e FROM products p CROSS JOIN m),
b AS (SELECT g.id, g.m, sum(coalesce(u.quantity, 0)) AS q FROM g JOIN purchases u
      ON u.tenant_id = g.tenant_id AND u.product_id = g.id AND u.purchase_date > g.e GROUP BY 1, 2),
s AS (SELECT g.id, g.m, sum(coalesce(l.quantity, 0)) AS q FROM g JOIN bill_lines l ON l.tenant_id = g.tenant_id AND l.product_id = g.id
      JOIN bills h ON h.tenant_id = l.tenant_id AND h.id = l.sale_id AND h.bill_date > g.e GROUP BY 1, 2),
c AS (SELECT g.id, g.m, coalesce(u.purchase_price, 0) AS price,
        row_number() OVER (PARTITION BY g.id, g.m ORDER BY u.purchase_date DESC, u.id DESC) AS k
      FROM g JOIN purchases u ON u.tenant_id = g.tenant_id AND u.product_id = g.id AND u.purchase_date <= g.e AND u.quantity > 0),
v AS (SELECT g.tenant_id, g.m, sum((coalesce(opening_stock, 0) - coalesce(b.q, 0) + coalesce(s.q, 0))
               * coalesce(c.price, g.purchase_price, 0)) AS value
      FROM g LEFT JOIN b ON b.id = g.id AND b.m = g.m LEFT JOIN s ON s.id = g.id AND s.m = g.m
      LEFT JOIN c ON c.id = g.id AND c.m = g.m AND c.k = 1 GROUP BY 1, 2)
SELECT t.id AS tenant_id, strftime(m.m, '%Y-%m') AS period, CAST(coalesce(value, 0) AS DECIMAL(24,4)) AS value
FROM (SELECT DISTINCT id FROM tenants) t CROSS JOIN m LEFT JOIN v ON v.tenant_id = t.id AND v.m = m.m
"""
