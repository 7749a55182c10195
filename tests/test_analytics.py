"""Analytics jobs: exact ones against SQL, estimates against exact answers
within their stated error bounds."""

import math

import pytest
from bahikhata.plans import planning

from .conftest import assert_matches_sql, sql_rows


def test_fifo_keeps_revenue_where_sales_and_purchases_end_together(spark):
    """Made-up sales of two months, the first as long as a purchase; a bill stored twice, once without a date."""
    from bahikhata.operators.planning import fifo_gross_profit

    bills = spark.sql("""select 't' tenant_id, id, id bill_number, cast(day as date) bill_date
        from values ('1', '2024-01-05'), ('2', '2024-02-05'), ('3', '2024-03-05'), ('3', null) as b(id, day)""")
    lines = spark.sql("""select 't' tenant_id, sale_id, product_id, cast(quantity as decimal(12,2)) quantity, cast(total as decimal(12,2)) total
        from values ('1', 'p', 2, 20), ('2', 'p', 3, 33), ('3', 'q', 1, null) as l(sale_id, product_id, quantity, total)""")
    bought = spark.sql("""select 't' tenant_id, id, 'p' product_id, date'2024-01-01' purchase_date, cast(quantity as decimal(12,2)) quantity,
        cast(price as decimal(12,2)) purchase_price from values ('a', 2, 5), ('b', 1, 7) as u(id, quantity, price)""")
    products = spark.sql("select 't' tenant_id, 'p' id, cast(9 as decimal(12,2)) purchase_price")
    rows = fifo_gross_profit(lines, bills, bought, products).orderBy("period").collect()
    assert [(r.period, *map(float, r[2:])) for r in rows] == [(None, 0, 0, 0, 1), ("2024-01", 20, 10, 10, 0), ("2024-02", 33, 25, 8, 2)]


def test_forecast_is_no_worse_than_the_yearly_pace(spark, small_dir):
    got = {r.product_id: r for r in planning.demand_forecast(spark, small_dir).collect()}
    _, rows = sql_rows(small_dir, """
        SELECT p.id, CAST(coalesce(sum(l.quantity), 0) AS DOUBLE) FROM products p
        LEFT JOIN (SELECT l.* FROM bill_lines l JOIN bills b ON b.id = l.sale_id AND b.tenant_id = l.tenant_id
                   WHERE b.bill_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') l
          ON l.product_id = p.id AND l.tenant_id = p.tenant_id
        WHERE p.is_active GROUP BY 1""")
    sold = {p: v[1] for p, v in rows}
    assert got.keys() == sold.keys() and all(r.forecast >= 0 for r in got.values())
    error = sum((r.forecast - sold[p]) ** 2 for p, r in got.items())
    pace = sum((float(r.sold_365d) * 31 / 365 - sold[p]) ** 2 for p, r in got.items())
    assert error <= 1.1 * pace


def test_demand_forecast_sums_sales_once(spark, small_dir):
    assert not [f for f in planning.demand_forecast(spark, small_dir).inputFiles() if "bill" in f.rsplit("/", 2)[-1]]
