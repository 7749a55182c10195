"""Reports over sales, purchases, supplier payments and expenses.

Each report runs for every shop at once. Aggregates are computed on the fact
table first (partial aggregation happens before the shuffle, so a hot shop
costs one pre-aggregated row per task) and joined to the shop or master table
afterwards. Date ranges are inclusive; null amounts count as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, nz, total
from ..functions.text import ustrip
from .ranking import BILL_MINUTE, leading, number_rows

PAYMENT_MODES = ["Cash", "UPI", "Card", "Mixed"]
OPENING_BALANCE = "Opening Balance"
PAID = "Paid"
PENDING = "Pending/Partial"
# A balance at or below half a paisa counts as settled.
SETTLED_TOLERANCE = "0.005"


def in_range(c: str, sd, ed) -> Column:
    return F.col(c).between(F.lit(sd).cast("date"), F.lit(ed).cast("date"))


def on_day(c: str, day) -> Column:
    return F.col(c) == F.lit(day).cast("date")


def period_of(c: str, view: str = "month") -> Column:
    """``yyyy-MM`` text for the month view, ISO date text for the day view."""
    if view == "day":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.date_format(F.col(c), "yyyy-MM")


def per_shop(tenants: DataFrame, facts: DataFrame, zero_cols: dict[str, int]) -> DataFrame:
    """Every shop of ``tenants`` with its aggregated facts; missing facts are 0."""
    shops = tenants.select(F.col("id").alias("tenant_id")).distinct()
    out = shops.join(facts, "tenant_id", "left")
    return out.select("tenant_id", *[
        (F.coalesce(F.col(c), F.lit(0)).cast(f"decimal({p},2)") if p else
         F.coalesce(F.col(c), F.lit(0)).cast("bigint")).alias(c)
        for c, p in zero_cols.items()])


# -- profit and loss ---------------------------------------------------------

def profit_loss(tenants: DataFrame, bills: DataFrame, purchases: DataFrame,
                expenses: DataFrame, sd, ed) -> DataFrame:
    """Sales (tax included) minus purchases (paid or not) minus expenses."""
    facts = (bills.where(in_range("bill_date", sd, ed))
             .select("tenant_id", nz("grand_total").alias("s"), F.lit(0).alias("p"), F.lit(0).alias("e"))
             .unionByName(purchases.where(in_range("purchase_date", sd, ed))
                          .select("tenant_id", F.lit(0).alias("s"), nz("total_amount").alias("p"), F.lit(0).alias("e")))
             .unionByName(expenses.where(in_range("expense_date", sd, ed))
                          .select("tenant_id", F.lit(0).alias("s"), F.lit(0).alias("p"), nz("amount").alias("e"))))
    agg = facts.groupBy("tenant_id").agg(total("s").alias("sales"), total("p").alias("purchases"),
                                         total("e").alias("expenses"))
    out = per_shop(tenants, agg, {"sales": 18, "purchases": 18, "expenses": 18})
    return out.withColumn("net_profit", dec(F.col("sales") - F.col("purchases") - F.col("expenses")))


def daily_net(tenants, bills, purchases, expenses, day) -> DataFrame:
    """The daily feed's figures: profit and loss of one day."""
    out = profit_loss(tenants, bills, purchases, expenses, day, day)
    return out.withColumnRenamed("net_profit", "net")


def day_summary(tenants, bills, purchases, payments, day) -> DataFrame:
    """One day's sales with tenders, purchases and supplier payments by tender."""
    z = F.lit(0)
    facts = (bills.where(on_day("bill_date", day))
             .select("tenant_id", nz("grand_total").alias("st"), nz("cash_amount").alias("sc"),
                     nz("upi_amount").alias("su"), z.alias("pt"), z.alias("pc"), z.alias("pu"))
             .unionByName(purchases.where(on_day("purchase_date", day))
                          .select("tenant_id", z.alias("st"), z.alias("sc"), z.alias("su"),
                                  nz("total_amount").alias("pt"), z.alias("pc"), z.alias("pu")))
             .unionByName(payments.where(on_day("payment_date", day))
                          .select("tenant_id", z.alias("st"), z.alias("sc"), z.alias("su"), z.alias("pt"),
                                  nz("cash_amount").alias("pc"), nz("upi_amount").alias("pu"))))
    names = {"st": "sales_total", "sc": "sales_cash", "su": "sales_upi", "pt": "purchases_total",
             "pc": "payments_cash", "pu": "payments_upi"}
    agg = facts.groupBy("tenant_id").agg(*[total(k).alias(v) for k, v in names.items()])
    return per_shop(tenants, agg, {v: 18 for v in names.values()})


# -- bill summaries ----------------------------------------------------------

def payment_mode_summary(tenants, bills, sd, ed) -> DataFrame:
    """Bill value per payment mode; cash means Cash-mode bills only."""
    b = bills.where(in_range("bill_date", sd, ed))
    aggs = [total(F.when(F.col("payment_mode") == m, F.col("grand_total"))).alias(m.lower())
            for m in PAYMENT_MODES]
    agg = b.groupBy("tenant_id").agg(*aggs, total("grand_total").alias("total"),
                                     F.count(F.lit(1)).alias("bills"))
    return per_shop(tenants, agg, {"cash": 18, "upi": 18, "card": 18, "mixed": 18, "total": 18,
                                   "bills": 0})


def collection_summary(tenants, bills, sd, ed) -> DataFrame:
    """Money collected by tender: all cash (Mixed included), all UPI, card bills."""
    b = bills.where(in_range("bill_date", sd, ed))
    agg = b.groupBy("tenant_id").agg(
        total("cash_amount").alias("cash"), total("upi_amount").alias("upi"),
        total(F.when(F.col("payment_mode") == "Card", F.col("grand_total"))).alias("card"),
        total("grand_total").alias("total"))
    return per_shop(tenants, agg, {"cash": 18, "upi": 18, "card": 18, "total": 18})


def sales_by_period(bills, sd, ed, view: str = "month") -> DataFrame:
    b = bills.where(in_range("bill_date", sd, ed)).withColumn("period", period_of("bill_date", view))
    return b.groupBy("tenant_id", "period").agg(
        total("cash_amount").alias("cash_received"), total("upi_amount").alias("upi_received"),
        total("grand_total").alias("total_sales"), F.count(F.lit(1)).alias("bills"))


def purchases_by_period(purchases, sd, ed, view: str = "month") -> DataFrame:
    p = purchases.where(in_range("purchase_date", sd, ed)).withColumn("period", period_of("purchase_date", view))
    out = p.groupBy("tenant_id", "period").agg(
        total("total_amount").alias("total_purchase"), total("paid_amount").alias("paid"),
        F.count(F.lit(1)).alias("entries"))
    return out.select("tenant_id", "period", "total_purchase", "paid",
                      dec(F.col("total_purchase") - F.col("paid")).alias("balance"), "entries")


def payments_by_period(payments, sd, ed, view: str = "month") -> DataFrame:
    p = payments.where(in_range("payment_date", sd, ed)).withColumn("period", period_of("payment_date", view))
    return p.groupBy("tenant_id", "period").agg(
        total("cash_amount").alias("cash_paid"), total("upi_amount").alias("upi_paid"),
        total("total_amount").alias("total"), F.count("total_amount").alias("payments"))


def purchase_totals(tenants, purchases, sd, ed) -> DataFrame:
    p = purchases.where(in_range("purchase_date", sd, ed))
    agg = p.groupBy("tenant_id").agg(total("total_amount").alias("purchased"),
                                     total("paid_amount").alias("paid"))
    out = per_shop(tenants, agg, {"purchased": 18, "paid": 18})
    return out.withColumn("due", dec(F.col("purchased") - F.col("paid")))


def expenses_by_type(expenses, sd, ed) -> DataFrame:
    """Amount per exact expense type plus one total row per shop.

    A null type is left out of the breakdown but counted in the total.
    """
    e = expenses.where(in_range("expense_date", sd, ed))
    grouped = e.groupBy("tenant_id", "expense_type").agg(total("amount").alias("amount"))
    types = (grouped.where(F.col("expense_type").isNotNull())
             .select("tenant_id", "expense_type", F.lit(False).alias("is_total"), "amount"))
    totals = (grouped.groupBy("tenant_id").agg(total("amount").alias("amount"))
              .select("tenant_id", F.lit(None).cast("string").alias("expense_type"),
                      F.lit(True).alias("is_total"), "amount"))
    # At most one row per (shop, type): a window per shop is bounded by the
    # shop's number of distinct types.
    w = Window.partitionBy("tenant_id").orderBy(F.col("amount").desc(), F.col("expense_type").asc())
    types = types.withColumn("position", F.row_number().over(w))
    return types.unionByName(totals.withColumn("position", F.lit(None).cast("int")))


# -- listings ----------------------------------------------------------------

BILL_MONEY = ["subtotal", "discount", "gst", "grand_total", "cash_amount", "upi_amount"]


def sales_report(bills, sd, ed) -> DataFrame:
    b = bills.where(in_range("bill_date", sd, ed)).select(
        F.col("id").alias("bill_id"), "tenant_id", "bill_number", "bill_date", "customer_name",
        "customer_mobile", "payment_mode", *BILL_MONEY)
    return number_rows(b, ["tenant_id"], F.col("bill_date"),
                       [F.col("bill_date").desc(), F.col("bill_number").desc(), F.col("bill_id").asc()], descending=True)


def sales_for_date(bills, day) -> DataFrame:
    b = bills.where(on_day("bill_date", day)).select(
        F.col("id").alias("bill_id"), "tenant_id", "bill_number", "customer_name", "payment_mode",
        "cash_amount", "upi_amount", "grand_total")
    return number_rows(b, ["tenant_id"], leading("bill_number", BILL_MINUTE),
                       [F.col("bill_number").desc(), F.col("bill_id").asc()], descending=True)


def expense_report(expenses, sd, ed) -> DataFrame:
    e = expenses.where(in_range("expense_date", sd, ed)).select(
        F.col("id").alias("expense_id"), "tenant_id", "expense_date", "expense_type", "amount", "remarks")
    return number_rows(e, ["tenant_id"], F.col("expense_date"), [F.col("expense_date").desc(), F.col("expense_id").asc()],
                       descending=True)


def customer_history(customers, bills) -> DataFrame:
    """Every bill of every saved customer, linked by the exact mobile text."""
    c = customers.where(F.col("mobile").isNotNull() & (F.col("mobile") != "")).select(
        F.col("id").alias("customer_id"), "tenant_id", "mobile")
    b = bills.where(F.col("customer_mobile").isNotNull() & (F.col("customer_mobile") != "")).select(
        "tenant_id", F.col("customer_mobile").alias("mobile"), F.col("id").alias("bill_id"),
        "bill_number", "bill_date", "payment_mode", "subtotal", "discount", "gst", "grand_total")
    return c.join(b, ["tenant_id", "mobile"], "inner").select(
        "customer_id", "tenant_id", "mobile", "bill_id", "bill_number", "bill_date", "payment_mode",
        "subtotal", "discount", "gst", "grand_total")


def _names(df: DataFrame, alias: str) -> DataFrame:
    return df.select("tenant_id", F.col("id").alias(f"{alias}_id"), F.col("name").alias(alias))


def purchases_with_names(purchases, suppliers, products) -> DataFrame:
    """Purchases with the same-shop supplier and product names (null when none)."""
    return (purchases
            .join(_names(suppliers, "supplier"), ["tenant_id", "supplier_id"], "left")
            .join(_names(products, "product"), ["tenant_id", "product_id"], "left"))


def purchase_report(purchases, suppliers, products, sd, ed) -> DataFrame:
    p = purchases.where(in_range("purchase_date", sd, ed))
    named = purchases_with_names(p, suppliers, products).select(
        F.col("id").alias("purchase_id"), "tenant_id", "purchase_date", "supplier",
        F.coalesce("product", F.lit(OPENING_BALANCE)).alias("product"),
        "quantity", "total_amount", "paid_amount")
    return number_rows(named, ["tenant_id"], F.col("purchase_date"),
                       [F.col("purchase_date").desc(), F.col("purchase_id").asc()], descending=True)


PURCHASE_COLUMNS = ["tenant_id", "purchase_date", "supplier_id", "product_id", "quantity",
                    "purchase_price", "discount", "gst", "transport", "total_amount", "paid_amount",
                    "bill_photo_path", "bill_number"]


def purchase_history(purchases, suppliers, products, sd, ed, supplier_id: str | None = None) -> DataFrame:
    p = purchases.where(in_range("purchase_date", sd, ed))
    if supplier_id is not None:
        p = p.where(F.col("supplier_id") == supplier_id)
    named = purchases_with_names(p, suppliers, products)
    return named.select(F.col("id").alias("purchase_id"), *PURCHASE_COLUMNS,
                        F.col("supplier").alias("supplier_name"), F.col("product").alias("product_name"))


def supplier_transactions(purchases, products) -> DataFrame:
    """All purchase lines of every supplier with balance and paid status."""
    p = purchases.where(F.col("supplier_id").isNotNull()).join(
        _names(products, "product"), ["tenant_id", "product_id"], "left")
    bal = dec(nz("total_amount") - nz("paid_amount"), 13)
    return p.select(
        F.col("id").alias("purchase_id"), "tenant_id", "supplier_id", "purchase_date",
        F.coalesce("product", F.lit(OPENING_BALANCE)).alias("product"), "quantity",
        "total_amount", "paid_amount", bal.alias("balance"),
        F.when(bal <= F.lit(SETTLED_TOLERANCE).cast("decimal(4,3)"), PAID).otherwise(PENDING).alias("status"))


def pending_purchases(purchases, products) -> DataFrame:
    t = supplier_transactions(purchases, products)
    return t.where(F.col("status") == PENDING).drop("status")


def supplier_payment_report(payments, suppliers, sd, ed) -> DataFrame:
    p = payments.where(in_range("payment_date", sd, ed)).join(
        _names(suppliers, "supplier"), ["tenant_id", "supplier_id"], "left")
    out = p.select(F.col("id").alias("payment_id"), "tenant_id", "payment_date", "supplier",
                   "cash_amount", "upi_amount", "total_amount")
    return number_rows(out, ["tenant_id"], F.col("payment_date"),
                       [F.col("payment_date").desc(), F.col("payment_id").asc()], descending=True)


def master_list(products, suppliers, customers) -> DataFrame:
    """Active products, suppliers and customers by name, as pick lists show them."""
    def pick(df, kind, mobile):
        return df.where(F.col("is_active")).select(
            "tenant_id", F.lit(kind).alias("kind"), F.col("id").alias("entity_id"), "name",
            (F.col("mobile") if mobile else F.lit(None).cast("string")).alias("mobile"))
    rows = pick(products, "product", False).unionByName(pick(suppliers, "supplier", True)) \
        .unionByName(pick(customers, "customer", True))
    return number_rows(rows, ["tenant_id", "kind"], leading("name"), [F.col("name").asc(), F.col("entity_id").asc()])


# -- ledgers and stock -------------------------------------------------------

def supplier_ledger(suppliers, purchases) -> DataFrame:
    """All-time purchased, paid and due per supplier, largest due first.

    Purchases are aggregated per supplier before the join, so the join sees one
    row per supplier whatever the purchase volume.
    """
    agg = purchases.where(F.col("supplier_id").isNotNull()).groupBy(
        "tenant_id", "supplier_id").agg(total("total_amount").alias("tp"), total("paid_amount").alias("pd"))
    s = suppliers.select(F.col("id").alias("supplier_id"), "tenant_id", "name")
    out = s.join(agg, ["tenant_id", "supplier_id"], "left").select(
        "supplier_id", "tenant_id", "name",
        dec(nz("tp")).alias("total_purchased"), dec(nz("pd")).alias("total_paid"))
    out = out.withColumn("balance_due", dec(F.col("total_purchased") - F.col("total_paid")))
    return number_rows(out, ["tenant_id"], F.floor(F.col("balance_due") / 1000),
                       [F.col("balance_due").desc(), F.col("supplier_id").asc()], descending=True)


def stock_valuation(tenants, products) -> DataFrame:
    """Current stock of active products at cost and at price, rounded once."""
    p = products.where(F.col("is_active"))
    agg = p.groupBy("tenant_id").agg(
        F.sum(nz("opening_stock") * nz("purchase_price")).alias("c"),
        F.sum(nz("opening_stock") * nz("selling_price")).alias("v"))
    agg = agg.select("tenant_id", F.round("c", 2).alias("at_cost"), F.round("v", 2).alias("at_price"))
    out = per_shop(tenants, agg, {"at_cost": 20, "at_price": 20})
    return out.withColumn("potential_profit", dec(F.col("at_price") - F.col("at_cost"), 20))


def is_low_stock() -> Column:
    return (F.col("is_active") & F.col("opening_stock").isNotNull() & F.col("minimum_stock").isNotNull()
            & (F.col("opening_stock") <= F.col("minimum_stock")))


def low_stock(products) -> DataFrame:
    return products.where(is_low_stock()).select(
        F.col("id").alias("product_id"), "tenant_id", "name", "category", "brand", "unit",
        "opening_stock", "minimum_stock")


def dashboard_kpis(tenants, products, suppliers, customers, bills, expenses, as_of) -> DataFrame:
    """Counts of active masters, all-time sales and expenses, stock value, low stock."""
    z = F.lit(0)
    p = products.select("tenant_id", F.col("is_active").cast("int").alias("np"), z.alias("ns"), z.alias("nc"),
                        z.alias("s"), z.alias("e"),
                        F.when(F.col("is_active"), nz("opening_stock") * nz("purchase_price")).alias("v"),
                        F.when(is_low_stock(), 1).otherwise(0).alias("low"))
    s = suppliers.select("tenant_id", z.alias("np"), F.col("is_active").cast("int").alias("ns"), z.alias("nc"),
                         z.alias("s"), z.alias("e"), F.lit(None).alias("v"), z.alias("low"))
    c = customers.select("tenant_id", z.alias("np"), z.alias("ns"), F.col("is_active").cast("int").alias("nc"),
                         z.alias("s"), z.alias("e"), F.lit(None).alias("v"), z.alias("low"))
    b = bills.where(in_range("bill_date", "2000-01-01", as_of)).select(
        "tenant_id", z.alias("np"), z.alias("ns"), z.alias("nc"), nz("grand_total").alias("s"), z.alias("e"),
        F.lit(None).alias("v"), z.alias("low"))
    e = expenses.where(in_range("expense_date", "2000-01-01", as_of)).select(
        "tenant_id", z.alias("np"), z.alias("ns"), z.alias("nc"), z.alias("s"), nz("amount").alias("e"),
        F.lit(None).alias("v"), z.alias("low"))
    facts = p.unionByName(s).unionByName(c).unionByName(b).unionByName(e)
    agg = facts.groupBy("tenant_id").agg(
        F.sum(F.coalesce("np", z)).alias("products"), F.sum(F.coalesce("ns", z)).alias("suppliers"),
        F.sum(F.coalesce("nc", z)).alias("customers"), total("s").alias("sales"), total("e").alias("expenses"),
        F.round(F.sum("v"), 2).alias("stock_at_cost"), F.sum("low").alias("low_stock"))
    return per_shop(tenants, agg, {"products": 0, "suppliers": 0, "customers": 0, "sales": 18,
                                   "expenses": 18, "stock_at_cost": 20, "low_stock": 0})


def customer_spend(bills) -> DataFrame:
    """Bills and spend per exact buyer mobile, walk-ins and null mobiles included."""
    return bills.groupBy("tenant_id", "customer_mobile").agg(
        F.count(F.lit(1)).alias("bills"), total("grand_total").alias("total_spent"))


def usage_counts(products, suppliers, customers, bill_lines, purchases, bills) -> DataFrame:
    """How often each product, supplier and customer is used.

    Every fact table is counted per key before it meets the masters, so the
    walk-in mobile and best-selling products cost one row each in the join.
    """
    line_n = bill_lines.where(F.col("product_id").isNotNull()).groupBy(
        "tenant_id", F.col("product_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("sale_lines"))
    pur_p = purchases.where(F.col("product_id").isNotNull()).groupBy(
        "tenant_id", F.col("product_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("purchases"))
    pur_s = purchases.where(F.col("supplier_id").isNotNull()).groupBy(
        "tenant_id", F.col("supplier_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("purchases"))
    bill_m = bills.where(F.col("customer_mobile").isNotNull()).groupBy(
        "tenant_id", F.col("customer_mobile").alias("mobile")).agg(F.count(F.lit(1)).alias("sale_lines"))

    prod = (products.select("tenant_id", F.col("id").alias("entity_id"))
            .join(line_n, ["tenant_id", "entity_id"], "left").join(pur_p, ["tenant_id", "entity_id"], "left")
            .select("tenant_id", F.lit("product").alias("kind"), "entity_id",
                    F.coalesce("sale_lines", F.lit(0)).alias("sale_lines"),
                    F.coalesce("purchases", F.lit(0)).alias("purchases")))
    sup = (suppliers.select("tenant_id", F.col("id").alias("entity_id"))
           .join(pur_s, ["tenant_id", "entity_id"], "left")
           .select("tenant_id", F.lit("supplier").alias("kind"), "entity_id",
                   F.lit(0).cast("bigint").alias("sale_lines"),
                   F.coalesce("purchases", F.lit(0)).alias("purchases")))
    cus = (customers.select("tenant_id", F.col("id").alias("entity_id"), "mobile")
           .join(bill_m, ["tenant_id", "mobile"], "left")
           .select("tenant_id", F.lit("customer").alias("kind"), "entity_id",
                   F.when(ustrip("mobile") != "", F.coalesce("sale_lines", F.lit(0))).otherwise(0)
                   .cast("bigint").alias("sale_lines"),
                   F.lit(0).cast("bigint").alias("purchases")))
    out = prod.unionByName(sup).unionByName(cus)
    return out.select("tenant_id", "kind", "entity_id", F.col("sale_lines").cast("bigint").alias("sale_lines"),
                      F.col("purchases").cast("bigint").alias("purchases"),
                      ((F.col("sale_lines") + F.col("purchases")) > 0).alias("in_use"))


def top_products(bills, bill_lines, products, sd, ed, n: int = 10) -> DataFrame:
    """Each shop's n best products by line revenue over dated bills.

    Lines are aggregated per product before ranking; the per-shop top-n window
    is planned as a group limit, so only n rows per shop and task reach the
    final sort. Names are attached last, to n rows per shop.
    """
    dated = bills.where(in_range("bill_date", sd, ed)).select("tenant_id", F.col("id").alias("sale_id"))
    lines = bill_lines.where(F.col("product_id").isNotNull()).join(dated, ["tenant_id", "sale_id"], "left_semi")
    agg = lines.groupBy("tenant_id", "product_id").agg(total("quantity").alias("qty_sold"),
                                                       total("total").alias("revenue"))
    w = Window.partitionBy("tenant_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    named = ranked.join(_names(products, "product"), ["tenant_id", "product_id"], "left")
    return named.select("tenant_id", F.col("rank").cast("int").alias("rank"), "product_id", "product",
                        "qty_sold", "revenue")


def product_search(products, term: str) -> DataFrame:
    """Products, active or not, whose name or category matches a regex, any case."""
    rx = "(?iu)" + term
    hit = F.col("name").rlike(rx) | F.coalesce(F.col("category"), F.lit("")).rlike(rx)
    return products.where(hit).select(F.col("id").alias("product_id"), "tenant_id", "name", "category",
                                      "is_active")


def sellable_search(products, term: str) -> DataFrame:
    """Active, in-stock products whose name matches the till's regex, any case."""
    return products.where(F.col("is_active") & (F.col("opening_stock") > 0)
                          & F.col("name").rlike("(?iu)" + term)).select(
        F.col("id").alias("product_id"), "tenant_id", "name", "barcode", "selling_price", "gst",
        "opening_stock", "default_discount")
