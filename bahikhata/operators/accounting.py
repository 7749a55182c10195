"""Double-entry books from a shop's documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, nz

ACCOUNTS = ["cash", "upi", "receivable", "sales", "tax", "purchases", "payable", "expenses"]


def posted(documents: DataFrame, day: str, debits: dict[str, Column], credits: dict[str, Column]) -> DataFrame:
    """``tenant_id, month, account, debit, credit`` of all ``documents``, summed before they are split by account."""
    zero = F.lit(0).cast("decimal(20,2)")
    lines = [F.struct(F.lit(account).alias("account"), dec(F.sum(debits[account]), 20).alias("debit") if account in debits else zero.alias("debit"),
                      dec(F.sum(credits[account]), 20).alias("credit") if account in credits else zero.alias("credit"))
             for account in ACCOUNTS if account in debits or account in credits]
    months = documents.groupBy("tenant_id", F.trunc(day, "month").alias("month")).agg(F.array(*lines).alias("lines"))
    return months.select("tenant_id", "month", F.inline("lines"))


def trial_balance(bills: DataFrame, purchases: DataFrame, payments: DataFrame, expenses: DataFrame) -> DataFrame:
    """Debit, credit and running balance of every account by shop and month, from a shop's first document to its last.

    A sale puts what is not paid in cash or UPI under ``receivable``, and its
    tax apart from ``sales``. Purchases are owed (``payable``) until a payment
    to the supplier. In every month debits equal credits.
    """
    cash, upi, total = nz("cash_amount"), nz("upi_amount"), nz("grand_total")
    bought, spent = nz("total_amount"), nz("amount")
    entries = reduce(DataFrame.unionByName, [
        posted(bills, "bill_date", {"cash": cash, "upi": upi, "receivable": total - cash - upi}, {"tax": nz("gst"), "sales": total - nz("gst")}),
        posted(purchases, "purchase_date", {"purchases": bought}, {"payable": bought}),
        posted(payments, "payment_date", {"payable": cash + upi}, {"cash": cash, "upi": upi}),
        posted(expenses, "expense_date", {"expenses": spent}, {"cash": spent})])
    sums = entries.groupBy("tenant_id", "month", "account").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    span = sums.groupBy("tenant_id").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    every = span.select("tenant_id", F.explode("months").alias("month")).select(
        "tenant_id", "month", F.explode(F.array(*map(F.lit, ACCOUNTS))).alias("account"))
    so_far = Window.partitionBy("tenant_id", "account").orderBy("month")
    return every.join(sums, ["tenant_id", "month", "account"], "left").select(
        "tenant_id", F.date_format("month", "yyyy-MM").alias("period"), "account", dec(nz("debit"), 20).alias("debit"),
        dec(nz("credit"), 20).alias("credit"), dec(F.sum(nz("debit") - nz("credit")).over(so_far), 22).alias("balance"))


def month_end_stock_value(tenants: DataFrame, products: DataFrame, bill_lines: DataFrame, bills: DataFrame, purchases: DataFrame,
                          first: str, months: int) -> DataFrame:
    """Value of every shop's stock at the end of each of ``months`` months from ``first`` (its first day) on.

    Today's stock less what was bought since, plus what was sold since, gives
    the stock of a month's end. It is valued at the price of the last purchase
    up to then, or at the product's own cost without one. Sales are summed per
    product for all months at once, so they are sent by product only once;
    purchases are summed by product and month before they meet the products.
    """
    def nth(day: str) -> Column:
        """Months are counted from 1; earlier days lie in the first, later ones after the last."""
        since = F.floor(F.months_between(F.trunc(day, "month"), F.lit(first).cast("date"))).cast("int") + 1
        return F.least(F.greatest(since, F.lit(1)), F.lit(months + 1)).alias("nth")

    # Sales up to the first month's end change no stock that is asked for.
    dated = bills.select("tenant_id", F.col("id").alias("sale_id"), nth("bill_date")).where("nth > 1")
    hundredths = (nz("quantity") * 100).cast("long")  # exact, and narrower than a decimal sum for each month
    sold = bill_lines.where("product_id is not null").join(dated, ["tenant_id", "sale_id"]).groupBy(
        "tenant_id", F.col("product_id").alias("id")).agg(
        F.array(*[F.sum(F.when(F.col("nth") > month, hundredths)) for month in range(1, months + 1)]).alias("sold_since"))
    price = F.struct("purchase_date", "id", nz("purchase_price").cast("decimal(12,2)").alias("price"))
    bought = purchases.groupBy("tenant_id", "product_id", nth("purchase_date")).agg(
        F.sum(-nz("quantity")).alias("back"), F.max(F.when(F.col("quantity") > 0, price)).alias("last"))
    moves = bought.where(F.col("product_id").isNotNull()).groupBy(
        "tenant_id", F.col("product_id").alias("id")).agg(F.collect_list(F.struct("nth", dec("back", 20).alias("back"), "last")).alias("moves"))

    def value(month: Column) -> Column:
        later = F.filter("moves", lambda m: m["nth"] > month)
        unbought = dec(nz("opening_stock") + nz(F.element_at("sold_since", month)) * F.lit("0.01").cast("decimal(3,2)"), 20)
        stock = F.aggregate(later, unbought, lambda total, m: dec(total + m["back"], 20))
        last = F.array_max(F.transform(F.filter("moves", lambda m: m["nth"] <= month), lambda m: m["last"]))
        return (F.coalesce(stock, unbought) * F.coalesce(last["price"], nz("purchase_price"))).cast("decimal(24,4)")

    ends = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda month: F.struct(month.alias("nth"), value(month).alias("value")))
    values = (products.join(moves, ["tenant_id", "id"], "left").join(sold, ["tenant_id", "id"], "left")
              .select("tenant_id", F.inline(ends)).groupBy("tenant_id", "nth").agg(F.sum("value").alias("value")))
    every = tenants.select(F.col("id").alias("tenant_id")).distinct().select("tenant_id", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("nth"))
    return every.join(values, ["tenant_id", "nth"], "left").select(
        "tenant_id", F.date_format(F.add_months(F.lit(first).cast("date"), F.col("nth") - 1), "yyyy-MM").alias("period"),
        nz("value").cast("decimal(24,4)").alias("value"))
