"""The daily activity feed a shop can publish: totals, then its sales,
purchases and expenses of one day, as one table of sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec
from .ranking import BILL_MINUTE, leading, number_rows
from .reports import daily_net, on_day

FEED_COLUMNS = ["tenant_id", "section", "position", "item", "party", "mode", "quantity", "amount"]


def feed_shops(tenants: DataFrame) -> DataFrame:
    """Shops with the feed switched on; an unset switch is off."""
    return tenants.where(F.coalesce(F.col("feed_enabled"), F.lit(False))).select(
        F.col("id").alias("tenant_id")).distinct()


def feed_entries(bills: DataFrame, purchases: DataFrame, suppliers: DataFrame, products: DataFrame, expenses: DataFrame) -> DataFrame:
    """What a feed shows of every document: ``tenant_id, day, section, id, item, party, mode, quantity, amount``."""
    sup = suppliers.select("tenant_id", F.col("id").alias("supplier_id"), F.col("name").alias("s_name"))
    prod = products.select("tenant_id", F.col("id").alias("product_id"), F.col("name").alias("p_name"))
    named = purchases.join(sup, ["tenant_id", "supplier_id"], "left").join(prod, ["tenant_id", "product_id"], "left")

    def shaped(df: DataFrame, section: str, day: str, item: Column, party: Column, amount: str, mode: Column = F.lit(None),
               quantity: Column = F.lit(None)) -> DataFrame:
        return df.select("tenant_id", F.col(day).alias("day"), F.lit(section).alias("section"), "id", item.alias("item"),
                         party.alias("party"), mode.cast("string").alias("mode"), quantity.cast("decimal(12,2)").alias("quantity"),
                         dec(F.col(amount)).alias("amount"))

    return (shaped(bills, "sales", "bill_date", F.col("bill_number"), F.col("customer_name"), "grand_total", F.col("payment_mode"))
            .unionByName(shaped(named, "purchases", "purchase_date", F.coalesce("p_name", F.lit("")), F.coalesce("s_name", F.lit("")),
                                "total_amount", quantity=F.col("quantity")))
            .unionByName(shaped(expenses, "expenses", "expense_date", F.col("expense_type"), F.col("remarks"), "amount")))


def laid_out(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """The feed of one day per shop from its ``entries`` and ``totals`` (``tenant_id, sales, purchases, expenses``), with each entry's ``id``."""
    totals = totals.select("tenant_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f"Total {name.title()}").alias("item"), dec(F.col(name)).alias("amount"))
        for i, name in enumerate(("sales", "purchases", "expenses"), 1)]))).withColumn("section", F.lit("totals"))

    def section(name: str) -> DataFrame:
        return entries.where(F.col("section") == name).drop("day")

    sales = number_rows(section("sales"), ["tenant_id"], leading("item", BILL_MINUTE), [F.col("item").desc(), F.col("id").asc()],
                        descending=True)
    buys = number_rows(section("purchases"), ["tenant_id"], leading("id"), [F.col("id").desc()], descending=True)
    spend = number_rows(section("expenses"), ["tenant_id"], leading("id"), [F.col("id").asc()])
    return (sales.unionByName(buys).unionByName(spend).unionByName(totals, allowMissingColumns=True)
            .select(*FEED_COLUMNS, "id"))


def activity_feed(tenants, bills, purchases, suppliers, products, expenses, day) -> DataFrame:
    """One day's feed for every shop with the feed switched on."""
    shops = feed_shops(tenants)
    net = daily_net(tenants, bills, purchases, expenses, day).join(shops, "tenant_id", "left_semi")
    entries = feed_entries(bills.where(on_day("bill_date", day)), purchases.where(on_day("purchase_date", day)), suppliers, products,
                           expenses.where(on_day("expense_date", day)))
    return laid_out(entries.join(shops, "tenant_id", "left_semi"), net).select(*FEED_COLUMNS)
