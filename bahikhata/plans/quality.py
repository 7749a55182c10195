"""Lookup, catalog, shop and data-quality jobs, with SQL statements of their
results where SQL can state them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE_CLASS, sql_ustrip
from ..operators import catalog, quality, tenancy
from ..sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table
from . import changes
from .reports import AS_OF


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every table with its declared schema and report what was read."""
    parts = []
    for name in TABLE_NAMES:
        df = read_table(spark, folder, name)
        first = SCHEMAS[name].fields[0].name
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col(first).isNull(), 1)).alias("null_ids"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(SCHEMAS[name].fields)).alias("columns"), "null_ids"))
    return reduce(DataFrame.unionByName, parts)


TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, {len(SCHEMAS[n].fields)} AS columns, "
    f"count(*) FILTER (WHERE {SCHEMAS[n].fields[0].name} IS NULL) AS null_ids FROM {n}"
    for n in TABLE_NAMES)


def barcode_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's barcode normalised to the text the till compares."""
    return catalog.barcode_clean(Tables(spark, folder).products)


_CLEAN = f"""CASE WHEN regexp_matches(coalesce({sql_ustrip('barcode')}, ''), '^[0-9]+\\.0$')
  THEN regexp_replace(coalesce({sql_ustrip('barcode')}, ''), '\\.0$', '')
  ELSE coalesce({sql_ustrip('barcode')}, '') END"""

BARCODE_CLEAN_SQL = f"""
SELECT id AS product_id, tenant_id, barcode, {_CLEAN} AS clean,
  barcode IS NULL OR {_CLEAN} <> barcode AS changed
FROM products
"""


def duplicate_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_barcodes(Tables(spark, folder).products)


DUPLICATE_BARCODES_SQL = f"""
WITH c AS (SELECT tenant_id, id, is_active, {_CLEAN} AS barcode FROM products)
SELECT tenant_id, barcode, count(*) AS products, count(*) FILTER (WHERE is_active) AS active,
  list_sort(list(id)) AS product_ids
FROM c WHERE barcode <> '' GROUP BY 1, 2 HAVING count(*) >= 2
"""


def backfill_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.backfill_barcodes(Tables(spark, folder).products)


BACKFILL_BARCODES_SQL = f"""
SELECT id AS product_id, tenant_id, barcode AS old_barcode,
  'IN' || upper(substr(replace(id, '-', ''), 1, 10)) AS new_barcode
FROM products WHERE coalesce({sql_ustrip('barcode')}, '') = ''
"""


def import_match_index(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.import_match_index(t.products, t.suppliers, t.customers)


IMPORT_MATCH_INDEX_SQL = f"""
WITH r AS (
  SELECT tenant_id, 'product' AS kind, lower({sql_ustrip('name')}) AS match_key, name, id FROM products
  UNION ALL SELECT tenant_id, 'supplier', lower({sql_ustrip('name')}), name, id FROM suppliers
  UNION ALL SELECT tenant_id, 'customer', lower({sql_ustrip('name')}), name, id FROM customers)
SELECT tenant_id, kind, match_key, arg_max(id, (name, id)) AS entity_id, count(*) AS candidates
FROM r GROUP BY 1, 2, 3
"""


def name_resolve(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.name_resolve(t.carts, t.products)


NAME_RESOLVE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM carts),
l AS (SELECT DISTINCT request_id, tenant_id, u.l.line_no AS line_no, u.l.name AS name
      FROM r, unnest(r.lines) AS u(l) WHERE u.l.name IS NOT NULL AND u.l.qty > 0),
i AS (SELECT tenant_id, name, min(id) AS resolved_id, count(*) AS matches FROM products GROUP BY 1, 2)
SELECT l.request_id, l.line_no, l.tenant_id, l.name, i.resolved_id, CAST(coalesce(i.matches, 0) AS BIGINT) AS matches
FROM l LEFT JOIN i ON i.tenant_id = l.tenant_id AND i.name = l.name
"""


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.constraint_check({n: getattr(t, n) for n in quality.REQUIRED})


def _not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}', CAST(id AS VARCHAR), 'not_null' FROM {n} WHERE "
        + " OR ".join(f"{c} IS NULL" for c in cols) for n, cols in quality.REQUIRED.items())


CONSTRAINT_CHECK_SQL = "SELECT DISTINCT * FROM (\n" + _not_null_sql() + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    [f"SELECT '{n}', id, 'duplicate' FROM {n} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
     for n in quality.REQUIRED]
    + [f"SELECT '{n}', id, 'dangling' FROM {n} WHERE tenant_id IS NOT NULL "
       f"AND tenant_id NOT IN (SELECT id FROM tenants WHERE id IS NOT NULL)"
       for n in quality.REQUIRED if n != "tenants"]
    + ["SELECT 'bills', id, 'bad_value' FROM bills WHERE payment_mode IS NOT NULL "
       "AND payment_mode NOT IN ('Cash', 'UPI', 'Card', 'Mixed')",
       "SELECT 'subscriptions', id, 'bad_value' FROM subscriptions WHERE status IS NOT NULL "
       "AND status NOT IN ('active', 'expired', 'suspended', 'cancelled', 'demo')",
       "SELECT 'bills', b.id, 'duplicate' FROM bills b JOIN (SELECT tenant_id, bill_number FROM bills "
       "WHERE tenant_id IS NOT NULL AND bill_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d "
       "ON d.tenant_id = b.tenant_id AND d.bill_number = b.bill_number",
       "SELECT 'customers', c.id, 'duplicate' FROM customers c JOIN (SELECT tenant_id, mobile FROM customers "
       "WHERE tenant_id IS NOT NULL AND mobile IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d "
       "ON d.tenant_id = c.tenant_id AND d.mobile = c.mobile"]
    + [f"SELECT '{n}', id, 'dangling' FROM {n} WHERE {c} IS NOT NULL "
       f"AND {c} NOT IN (SELECT id FROM {tgt} WHERE id IS NOT NULL)"
       for n, c, tgt in quality.REFERENCES]) + "\n) AS v(table_name, row_id, rule)"


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.payment_reconciliation(t.purchases, t.supplier_payments)


PAYMENT_RECONCILIATION_SQL = """
WITH g AS (SELECT tenant_id, purchase_id, sum(coalesce(total_amount,0)) logged, count(*) n
           FROM supplier_payments WHERE purchase_id IS NOT NULL GROUP BY 1, 2)
SELECT p.tenant_id, p.id AS purchase_id, 'mismatch' AS kind, p.paid_amount,
  CAST(coalesce(g.logged,0) AS DECIMAL(18,2)) AS logged, CAST(coalesce(g.n,0) AS BIGINT) AS payments,
  CAST(coalesce(p.paid_amount,0) - coalesce(g.logged,0) AS DECIMAL(18,2)) AS difference
FROM purchases p LEFT JOIN g ON g.tenant_id = p.tenant_id AND g.purchase_id = p.id
WHERE coalesce(p.paid_amount,0) <> coalesce(g.logged,0)
UNION ALL
SELECT g.tenant_id, g.purchase_id, 'orphan_payments', NULL, CAST(g.logged AS DECIMAL(18,2)), g.n, NULL
FROM g WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.tenant_id = g.tenant_id AND p.id = g.purchase_id)
"""


def bill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.bill_reconciliation(t.bills, t.bill_lines)


BILL_RECONCILIATION_SQL = """
WITH s AS (SELECT sale_id, count(*) n, sum(coalesce(total,0)) t FROM bill_lines GROUP BY 1),
b AS (SELECT b.*, coalesce(s.n,0) AS lines, CAST(coalesce(s.t,0) AS DECIMAL(18,2)) AS line_sum,
        coalesce(subtotal,0) su, coalesce(discount,0) di, coalesce(grand_total,0) gt,
        coalesce(cash_amount,0) ca, coalesce(upi_amount,0) up
      FROM bills b LEFT JOIN s ON s.sale_id = b.id),
i AS (SELECT id, tenant_id, bill_number, lines, line_sum, subtotal, list_filter([
  CASE WHEN lines = 0 THEN 'no_lines' END,
  CASE WHEN su <> line_sum THEN 'subtotal' END,
  CASE WHEN gt < su - di THEN 'total' END,
  CASE WHEN (payment_mode = 'Cash' AND (ca <> gt OR up <> 0)) OR (payment_mode = 'UPI' AND (up <> gt OR ca <> 0))
         OR (payment_mode = 'Card' AND (ca <> 0 OR up <> 0)) OR (payment_mode = 'Mixed' AND abs(ca + up - gt) > 0.01)
       THEN 'tender' END,
  CASE WHEN payment_mode IS NULL OR payment_mode NOT IN ('Cash', 'UPI', 'Card', 'Mixed') THEN 'mode' END],
  lambda x: x IS NOT NULL) AS issues FROM b)
SELECT id AS bill_id, tenant_id, bill_number, CAST(lines AS BIGINT) AS lines, line_sum, subtotal, issues
FROM i WHERE len(issues) > 0
"""


def purchase_bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.purchase_bill_totals(Tables(spark, folder).purchases)


_LINE_TOTAL_SQL = """round(greatest(coalesce(quantity,0) * coalesce(purchase_price,0) - coalesce(discount,0), 0)
  + greatest(coalesce(quantity,0) * coalesce(purchase_price,0) - coalesce(discount,0), 0) * coalesce(gst,0) * 0.01
  + coalesce(transport,0), 2)"""

PURCHASE_BILL_TOTALS_SQL = f"""
WITH l AS (SELECT *, {_LINE_TOTAL_SQL} AS lt FROM purchases WHERE bill_number IS NOT NULL),
g AS (SELECT tenant_id, bill_number, supplier_id, purchase_date, count(*) AS lines,
        CAST(sum(lt) AS DECIMAL(18,2)) AS computed_total,
        CAST(sum(coalesce(total_amount,0)) AS DECIMAL(18,2)) AS stored_total,
        CAST(sum(coalesce(paid_amount,0)) AS DECIMAL(18,2)) AS paid
      FROM l GROUP BY 1, 2, 3, 4)
SELECT *, paid > computed_total + 0.01 AS overpaid, computed_total <> stored_total AS mismatch FROM g
"""


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_allocation(Tables(spark, folder).purchases)


# Shares in integer hundredths: round half up of a*w/S is
# sign(a*w) * floor((2|a*w| + S) / (2S)) for S > 0.
PAYMENT_ALLOCATION_SQL = """
WITH l AS (SELECT id, tenant_id, bill_number,
    CAST(round(coalesce(paid_amount,0) * 100) AS HUGEINT) AS pc, CAST(round(coalesce(total_amount,0) * 100) AS HUGEINT) AS wc,
    sum(CAST(round(coalesce(paid_amount,0) * 100) AS HUGEINT)) OVER b AS ac,
    sum(CAST(round(coalesce(total_amount,0) * 100) AS HUGEINT)) OVER b AS sc,
    max(id) OVER b AS last_id
  FROM purchases WHERE bill_number IS NOT NULL
  WINDOW b AS (PARTITION BY tenant_id, bill_number, supplier_id, purchase_date)),
r AS (SELECT *, CASE WHEN ac > 0 AND sc > 0 THEN
          sign(ac * wc) * ((2 * abs(ac * wc) + sc) // (2 * sc)) ELSE 0 END AS raw FROM l),
s AS (SELECT *, sum(CASE WHEN id <> last_id THEN raw ELSE 0 END) OVER (
          PARTITION BY tenant_id, bill_number, last_id) AS others FROM r)
SELECT id AS purchase_id, tenant_id, bill_number,
  CAST(CAST(CASE WHEN ac > 0 AND sc > 0 THEN (CASE WHEN id = last_id THEN ac - others ELSE raw END) ELSE 0 END
       AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS share
FROM s
"""


def ownership_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.ownership_check(t.purchases, t.suppliers, t.products)


OWNERSHIP_CHECK_SQL = """
WITH j AS (SELECT p.id AS purchase_id, p.tenant_id, p.supplier_id, p.product_id,
  list_filter([CASE WHEN p.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers s
                  WHERE s.tenant_id = p.tenant_id AND s.id = p.supplier_id) THEN 'supplier' END,
               CASE WHEN p.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products r
                  WHERE r.tenant_id = p.tenant_id AND r.id = p.product_id) THEN 'product' END],
              lambda x: x IS NOT NULL) AS problems FROM purchases p)
SELECT * FROM j WHERE len(problems) > 0
"""


def expense_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expense_type_variants(Tables(spark, folder).expenses)


EXPENSE_TYPE_VARIANTS_SQL = f"""
SELECT tenant_id, lower({sql_ustrip('expense_type')}) AS key, list_sort(list(DISTINCT expense_type)) AS spellings,
  count(*) AS expenses, CAST(sum(coalesce(amount,0)) AS DECIMAL(18,2)) AS amount
FROM expenses WHERE expense_type IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT expense_type) >= 2
"""


def purchase_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.purchase_lookup(t.supplier_payments, t.purchases)


PURCHASE_LOOKUP_SQL = """
SELECT y.id AS payment_id, y.tenant_id, y.purchase_id, p.id IS NOT NULL AS found, p.purchase_date, p.product_id,
  p.total_amount, p.paid_amount
FROM supplier_payments y LEFT JOIN purchases p ON p.tenant_id = y.tenant_id AND p.id = y.purchase_id
"""


def latest_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return tenancy.latest_subscription(Tables(spark, folder).subscriptions)


LATEST_SUBSCRIPTION_SQL = """
SELECT tenant_id, id AS subscription_id, plan, status, current_period_start, current_period_end, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, id DESC) rk FROM subscriptions)
WHERE rk = 1
"""


def subscription_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return tenancy.subscription_status(t.tenants, t.subscriptions, as_of)


SUBSCRIPTION_STATUS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, id DESC) rk
                          FROM subscriptions) WHERE rk = 1),
s AS (SELECT t.id AS tenant_id,
  CASE WHEN l.id IS NULL THEN 'none' WHEN l.status = 'demo' THEN 'demo'
       WHEN l.status IN ('suspended', 'cancelled') THEN l.status
       WHEN l.current_period_end < DATE '2024-12-31' THEN 'expired'
       WHEN l.status <> 'active' THEN l.status ELSE 'active' END AS state,
  l.current_period_end AS period_end
  FROM (SELECT DISTINCT id FROM tenants) t LEFT JOIN l ON l.tenant_id = t.id)
SELECT tenant_id, state, state IN ('active', 'demo') AS is_active, period_end FROM s
"""


def tenant_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tenancy.tenant_profile(Tables(spark, folder).tenants)


TENANT_PROFILE_SQL = f"""
SELECT id AS tenant_id, {sql_ustrip('installation_id')} AS shop_code, shop_name, address, mobile, gst_number,
  footer_message, terms, barcode_disclaimer, coalesce(configured, false) AS configured,
  coalesce(is_demo, false) AS is_demo, coalesce(feed_enabled, false) AS feed_enabled
FROM tenants
"""


def tax_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tax_rate_check(Tables(spark, folder).products)


TAX_RATE_CHECK_SQL = f"""
WITH p AS (SELECT *, nullif(regexp_replace(lower({sql_ustrip('name')}), '{WHITE_SPACE_CLASS}+', ' ', 'g'), '') AS item FROM products),
v AS (SELECT item, gst, count(DISTINCT tenant_id) AS n FROM p WHERE item IS NOT NULL AND gst IS NOT NULL GROUP BY 1, 2),
u AS (SELECT *, rank() OVER (PARTITION BY item ORDER BY n DESC) AS r FROM v),
w AS (SELECT item, min(gst) AS rate, min(n) AS n FROM u WHERE r = 1 GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT item, count(DISTINCT tenant_id) AS shops FROM p WHERE item IS NOT NULL AND gst IS NOT NULL GROUP BY 1)
SELECT id AS product_id, tenant_id, gst, rate AS usual_rate, coalesce(n, 0) AS votes, coalesce(shops, 0) AS shops,
  rate IS NOT NULL AND gst IS DISTINCT FROM rate AS suspect
FROM p LEFT JOIN w USING (item) LEFT JOIN s USING (item) WHERE is_active
"""
