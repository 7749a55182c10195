"""Streaming jobs run to completion over the tables present now.

Each job streams its tables with ``availableNow`` into a fresh folder below
the session's shared checkpoint folder (stream checkpoint and batch log side
by side) and returns the read-back result. Started again on the same folders
with new files present, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.tables import Tables
from ..streaming import cart_intake, daily_activity, live_feed, live_stock


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Live day totals per shop: sales, purchases, expenses and net."""
    base = scratch_path(spark, "stream-daily-activity")
    daily_activity.start(spark, folder, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return daily_activity.result(spark, f"{base}/log")


STREAM_DAILY_ACTIVITY_SQL = """
WITH f AS (
  SELECT tenant_id, bill_date AS day, coalesce(grand_total, 0) s, 0 p, 0 e FROM bills
  UNION ALL SELECT tenant_id, purchase_date, 0, coalesce(total_amount, 0), 0 FROM purchases
  UNION ALL SELECT tenant_id, expense_date, 0, 0, coalesce(amount, 0) FROM expenses)
SELECT tenant_id, day, CAST(sum(s) AS DECIMAL(18,2)) AS sales, CAST(sum(p) AS DECIMAL(18,2)) AS purchases,
  CAST(sum(e) AS DECIMAL(18,2)) AS expenses, CAST(sum(s) - sum(p) - sum(e) AS DECIMAL(18,2)) AS net
FROM f GROUP BY 1, 2
"""


def stream_activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop's published feed of its latest day."""
    base = scratch_path(spark, "stream-activity-feed")
    live_feed.start(spark, folder, f"{base}/feed", f"{base}/checkpoint").awaitTermination()
    return live_feed.result(spark, f"{base}/feed")


STREAM_ACTIVITY_FEED_SQL = """
WITH e AS (
  SELECT tenant_id, bill_date AS day, 'sales' AS section, id, bill_number AS item, customer_name AS party, payment_mode AS mode,
    NULL AS quantity, grand_total AS amount,
    row_number() OVER (PARTITION BY tenant_id, bill_date ORDER BY bill_number DESC, id) AS position FROM bills
  UNION ALL
  SELECT p.tenant_id, purchase_date, 'purchases', p.id, coalesce(r.name, ''), coalesce(s.name, ''), NULL, quantity, total_amount,
    row_number() OVER (PARTITION BY p.tenant_id, purchase_date ORDER BY p.id DESC)
  FROM purchases p LEFT JOIN products r ON r.tenant_id = p.tenant_id AND r.id = p.product_id
    LEFT JOIN suppliers s ON s.tenant_id = p.tenant_id AND s.id = p.supplier_id
  UNION ALL
  SELECT tenant_id, expense_date, 'expenses', id, expense_type, remarks, NULL, NULL, amount,
    row_number() OVER (PARTITION BY tenant_id, expense_date ORDER BY id) FROM expenses),
d AS (SELECT tenant_id, max(day) AS day FROM e WHERE tenant_id IN (SELECT id FROM tenants WHERE feed_enabled) GROUP BY 1),
f AS (SELECT e.* FROM e JOIN d USING (tenant_id, day)),
t AS (SELECT d.tenant_id, d.day, k.position, k.section, (SELECT coalesce(sum(amount), 0) FROM f
        WHERE f.tenant_id = d.tenant_id AND f.section = k.section) AS amount
      FROM d, (VALUES (1, 'sales'), (2, 'purchases'), (3, 'expenses')) AS k(position, section))
SELECT tenant_id, day, section, CAST(position AS INTEGER) AS position, item, party, mode, CAST(quantity AS DECIMAL(12,2)) AS quantity,
  CAST(amount AS DECIMAL(18,2)) AS amount FROM f
UNION ALL
SELECT tenant_id, day, 'totals', position, 'Total ' || upper(section[1]) || section[2:], NULL, NULL, NULL, CAST(amount AS DECIMAL(18,2)) FROM t
"""


def stream_cart_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Till requests per shop and hour: rows, distinct requests, repeats, late arrivals."""
    base = scratch_path(spark, "stream-cart-intake")
    cart_intake.start(spark, folder, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return cart_intake.result(spark, f"{base}/log")


STREAM_CART_INTAKE_SQL = """
WITH r AS (SELECT tenant_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, request_id,
             count(*) AS n, bool_or(received_at > ts + INTERVAL 1 HOUR) AS late
           FROM carts GROUP BY 1, 2, 3)
SELECT tenant_id, hour, CAST(sum(n) AS BIGINT) AS rows, count(*) AS requests,
  CAST(sum(n) - count(*) AS BIGINT) AS repeats, count(*) FILTER (WHERE late) AS late
FROM r GROUP BY 1, 2
"""


def stream_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Live stock of every product from the streamed till requests, admitted in their order."""
    products = Tables(spark, folder).products
    base = scratch_path(spark, "stream-stock")
    live_stock.start(spark, folder, f"{base}/log", f"{base}/checkpoint", products).awaitTermination()
    return live_stock.result(spark, f"{base}/log", products)
