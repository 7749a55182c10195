"""Planning jobs: buyer retention, first-in-first-out profit, demand forecast
and duplicate suppliers.

``*_SQL`` constants state the exact results in SQL over the tables; the
forecast has none and is tested against what was really sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import WALK_IN_MOBILE, sql_ustrip
from ..operators import planning
from ..sources.tables import Tables

FORECAST_CUTOFF = "2024-11-30"


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return planning.buyer_retention(Tables(spark, folder).bills)


BUYER_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT tenant_id, {sql_ustrip('customer_mobile')} AS buyer, date_trunc('month', bill_date) AS m
           FROM bills WHERE bill_date IS NOT NULL),
f AS (SELECT *, min(m) OVER (PARTITION BY tenant_id, buyer) AS c FROM v WHERE buyer <> '' AND buyer <> '{WALK_IN_MOBILE}'),
l AS (SELECT tenant_id, max(m) AS last FROM f GROUP BY 1),
s AS (SELECT tenant_id, c, count(*) AS n FROM f WHERE m = c GROUP BY 1, 2),
g AS (SELECT s.*, unnest(range(0, date_diff('month', c, last) + 1)) AS k FROM s JOIN l USING (tenant_id))
SELECT g.tenant_id, strftime(g.c, '%Y-%m') AS cohort, CAST(k AS INTEGER) AS months_later, n AS cohort_size,
  count(f.buyer) AS returned, count(f.buyer) / n AS retention
FROM g LEFT JOIN f ON f.tenant_id = g.tenant_id AND f.c = g.c AND date_diff('month', f.c, f.m) = k
GROUP BY g.tenant_id, g.c, k, n
"""


def fifo_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return planning.fifo_gross_profit(t.bill_lines, t.bills, t.purchases, t.products)


FIFO_GROSS_PROFIT_SQL = """
WITH d AS (SELECT tenant_id, id, min(struct_pack(d := bill_date, n := bill_number)) AS b FROM bills GROUP BY 1, 2),
s AS (SELECT l.tenant_id, l.product_id, l.quantity, l.total, strftime(b.d, '%Y-%m') AS period,
        sum(l.quantity) OVER (PARTITION BY l.tenant_id, l.product_id ORDER BY b.d NULLS FIRST, b.n NULLS FIRST, l.id
                              ROWS UNBOUNDED PRECEDING) AS hi
      FROM bill_lines l JOIN d ON d.tenant_id = l.tenant_id AND d.id = l.sale_id
      WHERE l.product_id IS NOT NULL AND l.quantity > 0),
p AS (SELECT tenant_id, product_id, quantity, coalesce(purchase_price, 0) AS price,
        sum(quantity) OVER (PARTITION BY tenant_id, product_id ORDER BY purchase_date NULLS FIRST, id
                            ROWS UNBOUNDED PRECEDING) AS hi
      FROM purchases WHERE product_id IS NOT NULL AND quantity > 0),
m AS (SELECT s.tenant_id, s.period, sum((least(s.hi, p.hi) - greatest(s.hi - s.quantity, p.hi - p.quantity)) * p.price) AS cost
      FROM s JOIN p ON p.tenant_id = s.tenant_id AND p.product_id = s.product_id
        AND p.hi > s.hi - s.quantity AND p.hi - p.quantity < s.hi GROUP BY 1, 2),
b AS (SELECT tenant_id, product_id, max(hi) AS bought FROM p GROUP BY 1, 2),
c AS (SELECT tenant_id, id, coalesce(min(purchase_price), 0) AS price FROM products GROUP BY 1, 2),
u AS (SELECT s.tenant_id, s.period, sum(coalesce(s.total, 0)) AS revenue,
        sum(greatest(least(s.quantity, s.hi - coalesce(b.bought, 0)), 0)) AS uncovered,
        sum(greatest(least(s.quantity, s.hi - coalesce(b.bought, 0)), 0) * coalesce(c.price, 0)) AS cost
      FROM s LEFT JOIN b ON b.tenant_id = s.tenant_id AND b.product_id = s.product_id
        LEFT JOIN c ON c.tenant_id = s.tenant_id AND c.id = s.product_id GROUP BY 1, 2)
SELECT u.tenant_id, u.period, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST(u.cost + coalesce(m.cost, 0) AS DECIMAL(22,4)) AS cost,
  CAST(revenue - u.cost - coalesce(m.cost, 0) AS DECIMAL(22,4)) AS gross_profit,
  CAST(uncovered AS DECIMAL(18,2)) AS uncovered_qty
FROM u LEFT JOIN m ON m.tenant_id = u.tenant_id AND m.period IS NOT DISTINCT FROM u.period
"""


def demand_forecast(spark: SparkSession, folder: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    t = Tables(spark, folder)
    return planning.demand_forecast(t.products, t.bill_lines, t.bills, cutoff)


def duplicate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return planning.duplicate_suppliers(t.suppliers, t.purchases)


DUPLICATE_SUPPLIERS_SQL = f"""
WITH RECURSIVE k AS (
  SELECT tenant_id, id, 'n' || lower({sql_ustrip('name')}) AS v FROM suppliers WHERE {sql_ustrip('name')} <> ''
  UNION SELECT tenant_id, id, 'm' || right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) FROM suppliers
    WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10
  UNION SELECT tenant_id, id, 'g' || upper({sql_ustrip('gst_number')}) FROM suppliers
    WHERE {sql_ustrip('gst_number')} <> ''),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.tenant_id = b.tenant_id AND a.v = b.v),
r(a, b) AS (SELECT id, id FROM suppliers UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT a AS id, min(b) AS business_id FROM r GROUP BY 1),
d AS (SELECT tenant_id, supplier_id, sum(coalesce(total_amount, 0) - coalesce(paid_amount, 0)) AS due
      FROM purchases GROUP BY 1, 2)
SELECT s.id AS supplier_id, s.tenant_id, business_id, count(*) OVER w AS records,
  CAST(sum(coalesce(due, 0)) OVER w AS DECIMAL(18,2)) AS due
FROM suppliers s JOIN g ON g.id = s.id LEFT JOIN d ON d.tenant_id = s.tenant_id AND d.supplier_id = s.id
WINDOW w AS (PARTITION BY s.tenant_id, business_id)
"""
