"""Data-quality checks: declared rules, reconciliations of stored totals and
payments, supplier-bill totals and payment allocation, ownership and
expense-type spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, nz, purchase_line_total, total
from ..functions.text import WHITE_SPACE_CLASS, match_key
from .reports import PAYMENT_MODES

SUBSCRIPTION_STATUSES = ["active", "expired", "suspended", "cancelled", "demo"]
# Mixed tenders may miss the bill total by at most one paisa.
SPLIT_TOLERANCE = "0.01"

# Required columns per table, as the store declares them.
REQUIRED = {
    "tenants": ["id", "shop_name", "is_demo", "created_at"],
    "subscriptions": ["id", "tenant_id", "plan", "status", "current_period_start", "current_period_end",
                      "created_at", "updated_at"],
    "products": ["id", "tenant_id", "name", "is_active"],
    "suppliers": ["id", "tenant_id", "name", "is_active"],
    "customers": ["id", "tenant_id", "name", "is_active"],
    "purchases": ["id", "tenant_id", "purchase_date"],
    "bills": ["id", "tenant_id", "bill_number", "bill_date"],
    "bill_lines": ["id", "tenant_id", "sale_id"],
    "expenses": ["id", "tenant_id", "expense_date"],
    "supplier_payments": ["id", "tenant_id", "payment_date"],
}
# References between tables: (table, column, referenced table).
REFERENCES = [
    ("bill_lines", "sale_id", "bills"),
    ("bill_lines", "product_id", "products"),
    ("purchases", "product_id", "products"),
    ("purchases", "supplier_id", "suppliers"),
    ("supplier_payments", "supplier_id", "suppliers"),
    ("supplier_payments", "purchase_id", "purchases"),
]


# Allowed values and unique keys within a shop: table -> (column, values), table -> column.
ALLOWED = {"bills": ("payment_mode", PAYMENT_MODES), "subscriptions": ("status", SUBSCRIPTION_STATUSES)}
UNIQUE = {"bills": "bill_number", "customers": "mobile"}


def _table_violations(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """All rules of one table in one pass over its rows and one grouping by id."""
    df = tables[name]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
    references = [(col, target) for table, col, target in REFERENCES if table == name]
    if name != "tenants":
        references.append(("tenant_id", "tenants"))
    dangling = F.lit(False)
    for col, target in references:
        ids = tables[target].select(F.col("id").alias(col)).distinct().withColumn(f"_{col}", F.lit(True))
        df = df.join(ids, col, "left")
        dangling = dangling | (F.col(col).isNotNull() & F.col(f"_{col}").isNull())
    bad_value = repeated = F.lit(False)
    if name in ALLOWED:
        col, values = ALLOWED[name]
        bad_value = F.coalesce(~F.col(col).isin(values), F.lit(False))
    if name in UNIQUE:
        has_key = F.col("tenant_id").isNotNull() & F.col(UNIQUE[name]).isNotNull()
        # Rows without a key are spread by id: they are no group of their own.
        same = Window.partitionBy("tenant_id", UNIQUE[name], F.when(~has_key, F.col("id")))
        repeated = has_key & (F.count(F.lit(1)).over(same) > 1)
    rows = df.select("id", missing.alias("not_null"), dangling.alias("dangling"), bad_value.alias("bad_value"),
                     repeated.alias("duplicate"))
    broken = rows.groupBy("id").agg(
        *[F.max(rule).alias(rule) for rule in ("not_null", "dangling", "bad_value")],
        (F.max("duplicate") | (F.col("id").isNotNull() & (F.count(F.lit(1)) > 1))).alias("duplicate"))
    rules = F.array_compact(F.array(*[F.when(F.col(rule), rule) for rule in broken.columns[1:]]))
    return broken.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                         F.explode(rules).alias("rule"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break a required column, allowed value, unique key or reference."""
    return reduce(DataFrame.unionByName, [_table_violations(tables, name) for name in REQUIRED])


def payment_reconciliation(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Purchases whose paid amount differs from their logged payments, and
    logged payments for purchases that do not exist."""
    logged = payments.where(F.col("purchase_id").isNotNull()).groupBy("tenant_id", "purchase_id").agg(
        total("total_amount").alias("logged"), F.count(F.lit(1)).alias("payments"))
    p = purchases.select("tenant_id", F.col("id").alias("purchase_id"), "paid_amount")
    j = p.join(logged, ["tenant_id", "purchase_id"], "left").select(
        "tenant_id", "purchase_id", F.lit("mismatch").alias("kind"), "paid_amount",
        dec(nz("logged")).alias("logged"), F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))
    mismatch = j.where(nz("paid_amount") != F.col("logged")).withColumn(
        "difference", dec(nz("paid_amount") - F.col("logged")))
    orphans = logged.join(p.select("tenant_id", "purchase_id"), ["tenant_id", "purchase_id"], "left_anti")
    orphans = orphans.select("tenant_id", "purchase_id", F.lit("orphan_payments").alias("kind"),
                             F.lit(None).cast("decimal(12,2)").alias("paid_amount"), "logged",
                             F.col("payments").cast("bigint").alias("payments"),
                             F.lit(None).cast("decimal(18,2)").alias("difference"))
    return mismatch.unionByName(orphans)


def _issue(name: str, cond: Column) -> Column:
    return F.when(cond, F.lit(name))


def tender_ok(mode: Column, cash: Column, upi: Column, grand_total: Column) -> Column:
    """Whether stored tenders agree with the payment mode; null for other modes."""
    tol = F.lit(SPLIT_TOLERANCE).cast("decimal(3,2)")
    return (F.when(mode == "Cash", (cash == grand_total) & (upi == 0))
            .when(mode == "UPI", (upi == grand_total) & (cash == 0))
            .when(mode == "Card", (cash == 0) & (upi == 0))
            .when(mode == "Mixed", F.abs(cash + upi - grand_total) <= tol))


def bill_reconciliation(bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Bills whose stored totals or tenders disagree with their lines or mode."""
    sums = bill_lines.groupBy(F.col("sale_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), total("total").alias("line_sum"))
    b = bills.join(sums, "id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint")) \
        .withColumn("line_sum", dec(nz("line_sum")))
    sub, disc, gt = nz("subtotal"), nz("discount"), nz("grand_total")
    mode = F.col("payment_mode")
    issues = F.array_compact(F.array(
        _issue("no_lines", F.col("lines") == 0),
        _issue("subtotal", sub != F.col("line_sum")),
        _issue("total", gt < sub - disc),
        _issue("tender", ~F.coalesce(tender_ok(mode, nz("cash_amount"), nz("upi_amount"), gt), F.lit(True))),
        _issue("mode", mode.isNull() | ~mode.isin(PAYMENT_MODES))))
    out = b.select(F.col("id").alias("bill_id"), "tenant_id", "bill_number", "lines", "line_sum", "subtotal",
                   issues.alias("issues"))
    return out.where(F.size("issues") > 0)


BILL_KEYS = ["tenant_id", "bill_number", "supplier_id", "purchase_date"]


def supplier_bill_lines(purchases: DataFrame) -> DataFrame:
    """Purchase lines that belong to a supplier bill (a non-null bill number)."""
    return purchases.where(F.col("bill_number").isNotNull())


def purchase_bill_totals(purchases: DataFrame) -> DataFrame:
    """Supplier bills recomputed from their lines, flagged when they disagree."""
    lines = supplier_bill_lines(purchases).withColumn("line_total", purchase_line_total(
        F.col("quantity"), F.col("purchase_price"), F.col("discount"), F.col("gst"), F.col("transport")))
    out = lines.groupBy(*BILL_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), total("line_total").alias("computed_total"),
        total("total_amount").alias("stored_total"), total("paid_amount").alias("paid"))
    tol = F.lit(SPLIT_TOLERANCE).cast("decimal(3,2)")
    return out.withColumn("overpaid", F.col("paid") > F.col("computed_total") + tol) \
        .withColumn("mismatch", F.col("computed_total") != F.col("stored_total"))


def payment_allocation(purchases: DataFrame) -> DataFrame:
    """Split each supplier bill's paid amount over its lines by line total.

    Lines in id order; each but the last gets round(amount * w / sum w, 2),
    the last takes the remainder so the shares add up exactly. The window is
    one supplier bill, bounded by the bill's lines. Operands are cast to
    narrow decimals so the quotient keeps 15 decimal places before rounding.
    """
    lines = supplier_bill_lines(purchases).select(
        "id", *BILL_KEYS, dec(nz("paid_amount"), 12).alias("paid"), dec(nz("total_amount"), 12).alias("w"))
    bill = Window.partitionBy(*BILL_KEYS)
    amount = F.sum("paid").over(bill)
    weight = F.sum("w").over(bill)
    lines = lines.withColumn("amount", dec(amount, 12)).withColumn("wsum", dec(weight, 14)) \
        .withColumn("last_id", F.max("id").over(bill))
    raw = F.when((F.col("amount") > 0) & (F.col("wsum") > 0),
                 F.round(F.col("amount") * F.col("w") / F.col("wsum"), 2)).otherwise(F.lit(0))
    lines = lines.withColumn("raw", dec(raw))
    others = F.sum(F.when(F.col("id") != F.col("last_id"), F.col("raw")).otherwise(0)).over(bill)
    share = F.when((F.col("amount") > 0) & (F.col("wsum") > 0),
                   F.when(F.col("id") == F.col("last_id"), F.col("amount") - others).otherwise(F.col("raw"))) \
        .otherwise(F.lit(0))
    return lines.select(F.col("id").alias("purchase_id"), "tenant_id", "bill_number", dec(share).alias("share"))


def ownership_check(purchases: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases naming a supplier or product that is not the shop's own."""
    s = suppliers.select("tenant_id", F.col("id").alias("supplier_id"), F.lit(True).alias("_s")).distinct()
    p = products.select("tenant_id", F.col("id").alias("product_id"), F.lit(True).alias("_p")).distinct()
    j = purchases.select(F.col("id").alias("purchase_id"), "tenant_id", "supplier_id", "product_id") \
        .join(s, ["tenant_id", "supplier_id"], "left").join(p, ["tenant_id", "product_id"], "left")
    problems = F.array_compact(F.array(
        _issue("supplier", F.col("supplier_id").isNotNull() & F.col("_s").isNull()),
        _issue("product", F.col("product_id").isNotNull() & F.col("_p").isNull())))
    out = j.select("purchase_id", "tenant_id", "supplier_id", "product_id", problems.alias("problems"))
    return out.where(F.size("problems") > 0)


def expense_type_variants(expenses: DataFrame) -> DataFrame:
    """Expense types of a shop that differ only in case or padding."""
    e = expenses.where(F.col("expense_type").isNotNull()).withColumn("key", match_key("expense_type"))
    out = e.groupBy("tenant_id", "key").agg(
        F.array_sort(F.collect_set("expense_type")).alias("spellings"),
        F.count(F.lit(1)).alias("expenses"), total("amount").alias("amount"))
    return out.where(F.size("spellings") >= 2)


def purchase_lookup(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every supplier payment with the purchase line it pays, if it exists."""
    p = purchases.select("tenant_id", F.col("id").alias("purchase_id"), "purchase_date", "product_id",
                         "total_amount", "paid_amount", F.lit(True).alias("_found"))
    j = payments.select(F.col("id").alias("payment_id"), "tenant_id", "purchase_id") \
        .join(p, ["tenant_id", "purchase_id"], "left")
    return j.select("payment_id", "tenant_id", "purchase_id",
                    F.coalesce("_found", F.lit(False)).alias("found"), "purchase_date", "product_id",
                    "total_amount", "paid_amount")


def tax_rate_check(products: DataFrame) -> DataFrame:
    """Active products whose GST rate is not the one that most shops charge for the same item.

    Names make an item, whatever their case and white space. Every shop has one
    vote for each rate that it charges for an item, so a large one cannot
    outvote others. A tie gives no usual rate, and nothing is suspect then.
    """
    spaced = F.regexp_replace(match_key("name"), f"{WHITE_SPACE_CLASS}+", " ")
    items = products.withColumn("item", F.when(spaced != "", spaced))
    votes = items.where(F.col("item").isNotNull() & F.col("gst").isNotNull()).select("item", "tenant_id", "gst").distinct()
    rates = votes.groupBy("item", "gst").agg(F.count("*").alias("votes"))
    most = rates.groupBy("item").agg(F.max("votes").alias("votes"))
    usual = rates.join(most, ["item", "votes"]).groupBy("item", "votes").agg(
        F.count("*").alias("rates"), F.max("gst").alias("usual_rate")).where("rates = 1").drop("rates")
    shops = votes.select("item", "tenant_id").distinct().groupBy("item").agg(F.count("*").alias("shops"))
    j = items.where("is_active").join(usual, "item", "left").join(shops, "item", "left")
    return j.select(F.col("id").alias("product_id"), "tenant_id", "gst", "usual_rate", F.coalesce("votes", F.lit(0)).alias("votes"),
                    F.coalesce("shops", F.lit(0)).alias("shops"),
                    (F.col("usual_rate").isNotNull() & ~F.col("gst").eqNullSafe(F.col("usual_rate"))).alias("suspect"))
