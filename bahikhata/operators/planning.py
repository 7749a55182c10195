"""Buying and planning: who comes back, what goods sold really cost, how much
will sell next month, and which supplier records are one business."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, nz, total
from ..functions.text import identified_buyer, match_key, nonblank_or_null
from ..session import stored
from .graphs import components


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def buyer_retention(bills: DataFrame) -> DataFrame:
    """Share of the buyers a shop gained in a month that came back in each later month.

    Only bills with a date and an identified buyer count. Months in which no
    one of a cohort returned are listed too, up to the shop's latest month.
    """
    visits = bills.select("tenant_id", identified_buyer("customer_mobile").alias("buyer"),
                          _month_number("bill_date").alias("month")).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("tenant_id", "buyer"))
    returned = visits.withColumn("first", first).groupBy("tenant_id", "first", "month").agg(F.count("*").alias("returned"))
    last = returned.groupBy("tenant_id").agg(F.max("month").alias("last"))
    grid = returned.where("month = first").withColumnRenamed("returned", "cohort_size").drop("month").join(
        last, "tenant_id").withColumn("month", F.explode(F.sequence("first", "last")))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return grid.join(returned, ["tenant_id", "first", "month"], "left").select(
        "tenant_id", cohort.alias("cohort"), (F.col("month") - F.col("first")).alias("months_later"), "cohort_size",
        nz("returned").cast("long").alias("returned"), (nz("returned") / F.col("cohort_size")).cast("double").alias("retention"))


def fifo_gross_profit(bill_lines: DataFrame, bills: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross profit with goods costed at what was paid for them, first bought first sold.

    Sold and bought units of a product are laid on one line, each month's sales
    and each purchase ending at its running quantity. Between two neighbouring
    ends lie units of one month and one purchase, so one window prices them all
    without joining sales with purchases. Sales are added up by month before,
    as their order within it changes no monthly cost: a product that sells all
    day brings one row per month to its window. Each month's revenue goes with
    its sales, so that they are read and joined once. Units sold beyond all
    bought cost the catalog's purchase price.
    """
    undated = F.bool_or(F.col("bill_date").isNull())
    dated = bills.groupBy("tenant_id", F.col("id").alias("sale_id")).agg(F.when(~undated, F.min("bill_date")).alias("bill_date"))
    monthly = bill_lines.where("product_id is not null and quantity > 0").join(dated, ["tenant_id", "sale_id"]).groupBy(
        "tenant_id", "product_id", F.trunc("bill_date", "month").alias("month")).agg(
        total("quantity").alias("quantity"), total("total").alias("revenue"))
    monthly = monthly.sortWithinPartitions("tenant_id")  # rows of a shop side by side take less space in the next shuffle
    bought = purchases.where("product_id is not null and quantity > 0")
    running = Window.partitionBy("tenant_id", "product_id").rowsBetween(Window.unboundedPreceding, 0)

    def end(*order: str) -> Column:
        return dec(F.sum("quantity").over(running.orderBy(*order)), 24).alias("end")

    # The last sale seen is in a struct, as its month may be null.
    sale_ends = monthly.select("tenant_id", "product_id", end("month"), "revenue", F.struct("month").alias("sale"))
    buy_ends = bought.select("tenant_id", "product_id", end("purchase_date", "id"), dec(nz("purchase_price"), 12).alias("price"))
    # From the last end backwards, the latest sale and purchase seen are those that the units below an end belong to.
    back = Window.partitionBy("tenant_id", "product_id").orderBy(F.col("end").desc())
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    units = sale_ends.unionByName(buy_ends, allowMissingColumns=True).select(
        "tenant_id", "product_id", "revenue", F.last("sale", True).over(seen).alias("sale"), F.last("price", True).over(seen).alias("price"),
        dec(F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units")).where("sale is not null")
    catalog = products.groupBy("tenant_id", F.col("id").alias("product_id")).agg(F.min("purchase_price").alias("catalog_price"))
    uncovered = F.col("price").isNull()
    months = units.join(catalog, ["tenant_id", "product_id"], "left").groupBy("tenant_id", F.col("sale.month").alias("month")).agg(
        total("revenue").alias("revenue"), F.sum(F.col("units") * F.coalesce("price", nz("catalog_price"))).alias("cost"),
        F.sum(F.when(uncovered, F.col("units")).otherwise(0)).alias("uncovered_qty"))
    return months.select(
        "tenant_id", F.date_format("month", "yyyy-MM").alias("period"), "revenue", dec("cost", 22, 4).alias("cost"),
        dec(F.col("revenue") - F.col("cost"), 22, 4).alias("gross_profit"), dec("uncovered_qty").alias("uncovered_qty"))


HORIZON_DAYS = 31


def demand_forecast(products: DataFrame, bill_lines: DataFrame, bills: DataFrame, cutoff: str) -> DataFrame:
    """Expected sales of every active product in the 31 days after ``cutoff``.

    A forecast blends three daily paces: the product's over a year and over a
    quarter, and that of its shop's average product over a year, which steadies
    products that seldom sell. The weights are those that would have forecast
    the last 31 days before the cutoff best from the year before them.
    """
    day = dt.date.fromisoformat(cutoff)
    before = day - dt.timedelta(HORIZON_DAYS)
    counted = F.col("bill_date").between(F.lit(before - dt.timedelta(364)), F.lit(day))
    dated = bills.where(counted).select("tenant_id", F.col("id").alias("sale_id"), "bill_date").repartition("tenant_id", "sale_id").distinct()
    lines = bill_lines.where("product_id is not null").join(dated, ["tenant_id", "sale_id"])

    def sold(last: dt.date, days: int) -> Column:
        inside = F.col("bill_date").between(F.lit(last - dt.timedelta(days - 1)), F.lit(last))
        return nz(F.sum(F.when(inside, nz("quantity"))))

    sums = lines.groupBy("tenant_id", "product_id").agg(
        sold(day, 365).alias("year"), sold(day, 91).alias("quarter"), sold(day, HORIZON_DAYS).alias("latest"),
        sold(before, 365).alias("year_before"), sold(before, 91).alias("quarter_before"))
    active = products.where("is_active").select(F.col("id").alias("product_id"), "tenant_id").join(
        sums, ["tenant_id", "product_id"], "left").fillna(0)
    shop = active.groupBy("tenant_id").agg(
        F.avg("year").alias("shop_year"), F.avg("year_before").alias("shop_year_before"))
    rows = stored(products.sparkSession, active.join(shop, "tenant_id"))  # read twice: for the weights and for the forecast

    def paces(suffix: str) -> list[Column]:
        return [F.col(f"{name}{suffix}").cast("double") * HORIZON_DAYS / days
                for name, days in (("year", 365), ("quarter", 91), ("shop_year", 365))]

    weights = _blend(rows, paces("_before"), F.col("latest").cast("double"))
    blend = sum((F.lit(w) * x for w, x in zip(weights, paces(""))), F.lit(0.0))
    return rows.select("product_id", "tenant_id", dec("year").alias("sold_365d"), F.greatest(blend, F.lit(0.0)).alias("forecast"))


def _blend(rows: DataFrame, known: list[Column], wanted: Column) -> list[float]:
    """Weights of least squared error, drawn slightly towards the first pace alone.

    Products are summed as decimals, so that every run finds the same weights.
    """
    def summed(c: Column) -> Column:
        return F.coalesce(F.sum(c.cast("decimal(28,6)")), F.lit(0)).cast("double")

    n = len(known)
    sums = rows.select(*[summed(a * b) for a in known for b in [*known, wanted]]).first()
    table = np.array(sums, dtype=float).reshape(n, n + 1)
    pull = 0.01 * np.trace(table[:, :n]) + 1e-9
    start = np.eye(n)[0]
    return [float(w) for w in np.linalg.solve(table[:, :n] + pull * np.eye(n), table[:, n] + pull * start)]


def duplicate_suppliers(suppliers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Supplier records of a shop that are one business, with what the shop owes it.

    Records that share a name, a mobile or a tax number are linked, and links
    carry over. Every record is linked to the first one with the same value,
    not to all others, so common values cost no more than rare ones.
    """
    digits = F.regexp_replace("mobile", "[^0-9]", "")
    values = F.array(
        F.struct(F.lit("name").alias("kind"), nonblank_or_null(match_key("name")).alias("value")),
        F.struct(F.lit("mobile").alias("kind"), F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("value")),
        F.struct(F.lit("gst").alias("kind"), F.upper(nonblank_or_null("gst_number")).alias("value")))
    shared = suppliers.select("tenant_id", "id", F.inline(values)).where("value is not null")
    first = shared.groupBy("tenant_id", "kind", "value").agg(F.min("id").alias("first"))
    links = shared.join(first, ["tenant_id", "kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    business = components(suppliers.sparkSession, links)
    due = purchases.groupBy("tenant_id", F.col("supplier_id").alias("id")).agg(
        F.sum(nz("total_amount") - nz("paid_amount")).alias("due"))
    records = suppliers.select("tenant_id", "id").join(business.withColumnRenamed("node", "id"), "id", "left").join(
        due, ["tenant_id", "id"], "left").withColumn("business_id", F.coalesce("component", "id"))
    sums = records.groupBy("tenant_id", "business_id").agg(F.count("*").alias("records"), total("due").alias("due"))
    return records.drop("due").join(sums, ["tenant_id", "business_id"]).select(
        F.col("id").alias("supplier_id"), "tenant_id", "business_id", "records", "due")
