"""Posting rules: pricing till carts, admitting sales against live stock,
capturing new buyers and replaying supplier payments.

Admission is ordered: a rejected request consumes nothing, so a running sum
of demand is not enough (against a stock of 5, carts of 3, 4 and 2 give
accept, reject, accept). The job decides without order what needs none:

* Carts that fail a rule independent of stock are rejected by expressions.
* A product is *short* when the summed demand of all remaining carts exceeds
  its stock. Lines on other products can never fail.

Carts that touch a short product are decided in passes over all of them at
once. A cart that fits even if every open cart ahead of it is accepted, is
accepted; one that exceeds what the accepted carts ahead have left, is
rejected. The first open cart of a shop is always one or the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, nz, round2, sale_line_total
from ..session import checkpoint_root
from ..functions.text import ustrip
from .catalog import distinct_requests
from .reports import PAYMENT_MODES

SPLIT_TOLERANCE = "0.01"
CASH, UPI, CARD, MIXED = PAYMENT_MODES
# Rejection reasons of a till request, in the order the rules are checked.
REASONS = ["empty_cart", "bad_split", "bad_line", "insufficient_stock", "bad_mode"]
OUTCOME_COLUMNS = ["request_id", "tenant_id", "status", "reason", "subtotal", "discount", "gst", "grand_total",
                   "cash_amount", "upi_amount"]


def tender(mode: Column, grand_total: Column, cash: Column, upi: Column) -> Column:
    """(cash, upi) of a bill: all cash, all UPI, none for card, as given when mixed."""
    zero = F.lit(0).cast("decimal(12,2)")
    return (F.when(mode == CASH, F.struct(grand_total.alias("cash"), zero.alias("upi")))
            .when(mode == UPI, F.struct(zero.alias("cash"), grand_total.alias("upi")))
            .when(mode == CARD, F.struct(zero.alias("cash"), zero.alias("upi")))
            .when(mode == MIXED, F.struct(cash.alias("cash"), upi.alias("upi"))))


def split_off(mode: Column, grand_total: Column, cash: Column, upi: Column) -> Column:
    """A Mixed tender that misses the bill total by more than a paisa."""
    tol = F.lit(SPLIT_TOLERANCE).cast("decimal(3,2)")
    return F.coalesce((mode == MIXED) & (F.abs(nz(cash) + nz(upi) - grand_total) > tol), F.lit(False))


def _bill_money(df: DataFrame) -> DataFrame:
    """From ``subtotal`` and unrounded ``tax``: discount, gst, grand total, tender."""
    out = (df.withColumn("discount", dec(F.least(nz("req_discount"), F.col("subtotal")), 12))
           .withColumn("gst", dec(round2(F.col("tax")), 12))
           .withColumn("grand_total", dec(round2(F.col("subtotal") - F.col("discount") + F.col("tax")), 12)))
    t = tender(F.col("payment_mode"), F.col("grand_total"), F.col("req_cash"), F.col("req_upi"))
    return out.withColumn("cash_amount", dec(t.getField("cash"), 12)).withColumn(
        "upi_amount", dec(t.getField("upi"), 12))


def _headers(carts: DataFrame) -> DataFrame:
    return distinct_requests(carts).select(
        "request_id", "tenant_id", "seq", "ts", "received_at", "customer_name", "customer_mobile", "payment_mode",
        F.col("discount").alias("req_discount"), F.col("cash_amount").alias("req_cash"),
        F.col("upi_amount").alias("req_upi"), "save_customer", "lines")


def cart_pricing(carts: DataFrame) -> DataFrame:
    """Price every till request as the till does.

    Repeated products merge (quantities add; price, rate and unit discount
    come from the lowest line number). Deduplication hash-partitions the
    requests by ``request_id``; the explode and both aggregations keep that
    partitioning, so pricing costs one shuffle.
    """
    h = _headers(carts)
    lines = h.select("request_id", F.explode("lines").alias("l")).select("request_id", "l.*")
    merged = lines.groupBy("request_id", "product_id").agg(
        F.sum(nz("qty")).alias("qty"),
        F.min(F.struct("line_no", "selling_price", "gst", "discount_amt")).alias("first"))
    merged = merged.withColumn("line_total", sale_line_total(
        F.col("qty"), F.col("first.selling_price"), F.col("first.discount_amt")))
    per_cart = merged.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"), F.sum("line_total").alias("subtotal"),
        F.sum(F.col("line_total") * nz(F.col("first.gst")) * F.lit("0.01").cast("decimal(3,2)")).alias("tax"))
    j = h.drop("lines").join(per_cart, "request_id", "left").select(
        "request_id", "tenant_id", "payment_mode", "req_discount", "req_cash", "req_upi",
        F.coalesce("lines", F.lit(0)).alias("lines"), dec(nz("subtotal"), 12).alias("subtotal"),
        nz("tax").alias("tax"))
    priced = _bill_money(j)
    return priced.select(
        "request_id", "tenant_id", "lines", "subtotal", "discount", "gst", "grand_total", "cash_amount",
        "upi_amount", (~split_off(F.col("payment_mode"), F.col("grand_total"), F.col("req_cash"),
                                  F.col("req_upi"))).alias("split_ok"))


def customer_match(carts: DataFrame, customers: DataFrame) -> DataFrame:
    """Walk-in, existing active customer (by exact trimmed mobile) or new."""
    r = distinct_requests(carts).select("request_id", "tenant_id", ustrip("customer_mobile").alias("m"))
    c = customers.where(F.col("is_active") & F.col("mobile").isNotNull()).groupBy(
        "tenant_id", F.col("mobile").alias("m")).agg(F.min("id").alias("customer_id"))
    j = r.join(c, ["tenant_id", "m"], "left")
    cls = (F.when(F.col("m").isNull() | (F.col("m") == ""), "walk_in")
           .when(F.col("customer_id").isNotNull(), "existing").otherwise("new"))
    return j.select("request_id", "tenant_id", cls.alias("buyer_class"),
                    F.when(cls == "existing", F.col("customer_id")).alias("customer_id"))


def _demand(carts: DataFrame) -> DataFrame:
    """Summed quantity per (request, product) of every distinct request."""
    h = distinct_requests(carts)
    lines = h.select("request_id", "tenant_id", F.explode("lines").alias("l")).select(
        "request_id", "tenant_id", "l.product_id", "l.qty")
    return lines.where(F.col("product_id").isNotNull()).groupBy("request_id", "tenant_id", "product_id").agg(
        F.sum(nz("qty")).alias("in_cart"))


def stock_availability(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Each cart's demand per product against the product's stored stock."""
    d = _demand(carts)
    p = products.select("tenant_id", F.col("id").alias("product_id"), "opening_stock")
    j = d.join(p, ["tenant_id", "product_id"], "left")
    stock = dec(nz("opening_stock"), 12)
    return j.select("request_id", "tenant_id", "product_id", dec(F.col("in_cart"), 14).alias("in_cart"),
                    stock.alias("stock"), dec(F.greatest(stock - F.col("in_cart"), F.lit(0)), 14).alias("remaining"),
                    (F.col("in_cart") <= stock).alias("fits"))


# -- admission ---------------------------------------------------------------

def priced_requests(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct requests priced line by line, with the first stock-independent
    rejection reason (or null)."""
    h = _headers(carts)
    lines = h.select("request_id", "tenant_id", F.explode("lines").alias("l")).select(
        "request_id", "tenant_id", "l.*")
    own = products.select("tenant_id", F.col("id").alias("product_id"), F.lit(True).alias("_own")).distinct()
    lines = lines.join(own, ["tenant_id", "product_id"], "left")
    line_total = sale_line_total(F.col("qty"), F.col("selling_price"), F.col("discount_amt"))
    per = lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_total).alias("subtotal"),
        F.sum(line_total * nz("gst") * F.lit("0.01").cast("decimal(3,2)")).alias("tax"),
        F.max(F.when((nz("qty") <= 0) | F.col("_own").isNull(), 1).otherwise(0)).alias("bad_line"))
    j = h.drop("lines").join(per, "request_id", "left").withColumn("subtotal", dec(nz("subtotal"), 12)) \
        .withColumn("tax", nz("tax"))
    priced = _bill_money(j)
    reason = (F.when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, "empty_cart")
              .when(split_off(F.col("payment_mode"), F.col("grand_total"), F.col("req_cash"), F.col("req_upi")),
                    "bad_split")
              .when(F.col("bad_line") == 1, "bad_line"))
    return priced.withColumn("static_reason", reason).withColumn(
        "mode_ok", F.coalesce(F.col("payment_mode").isin(PAYMENT_MODES), F.lit(False)))


def _admit_contested(lines: DataFrame) -> DataFrame:
    """``request_id, verdict`` of carts that compete for short products.

    ``lines`` has one row per cart and short product: tenant_id, request_id,
    at, seq, mode_ok, product_id, in_cart, stock (had no cart been accepted
    before). The verdict is ``accepted``, ``insufficient_stock`` or
    ``bad_mode``; only accepted carts lower stock.
    """
    ahead = Window.partitionBy("tenant_id", "product_id").orderBy(
        "at", F.col("seq").asc_nulls_last(), "request_id").rowsBetween(Window.unboundedPreceding, -1)
    cart = Window.partitionBy("tenant_id", "request_id")
    is_open = F.col("verdict").isNull()
    state = lines.withColumn("stock", dec("stock", 24)).withColumn("verdict", F.lit(None).cast("string"))
    decided = []
    while True:
        taken = F.sum(F.when(F.col("verdict") == "accepted", F.col("in_cart"))).over(ahead)
        queued = F.sum(F.when(is_open & F.col("mode_ok"), F.col("in_cart"))).over(ahead)
        state = state.select(
            "tenant_id", "request_id", "at", "seq", "mode_ok", "product_id", "in_cart", "verdict",
            dec(F.col("stock") - nz(taken), 24).alias("stock"), nz(queued).alias("queued")).where(is_open)
        state = state.select(
            "tenant_id", "request_id", "at", "seq", "mode_ok", "product_id", "in_cart", "stock",
            F.when(F.max(F.col("in_cart") > F.col("stock")).over(cart), "insufficient_stock")
            .when(F.min(F.col("queued") + F.col("in_cart") <= F.col("stock")).over(cart),
                  F.when(F.col("mode_ok"), "accepted").otherwise("bad_mode")).alias("verdict")).checkpoint()
        decided.append(state.where(~is_open).select("request_id", "verdict").distinct())
        if state.where(is_open).isEmpty():
            return reduce(DataFrame.unionByName, decided)
        state = state.where(is_open | (F.col("verdict") == "accepted"))


def _with_receipts(lines: DataFrame, received: DataFrame) -> DataFrame:
    """``lines`` with their stock raised by the goods received up to their time (``at``), that instant included."""
    goods = received.join(lines, ["tenant_id", "product_id"], "left_semi").select(
        "tenant_id", "product_id", "at", nz("quantity").alias("_in"))
    so_far = Window.partitionBy("tenant_id", "product_id").orderBy("at")  # rows of one instant count for each other
    both = lines.unionByName(goods, allowMissingColumns=True).withColumn("_in", F.sum("_in").over(so_far))
    return both.where(F.col("request_id").isNotNull()).withColumn("stock", dec(F.col("stock") + nz("_in"), 24)).drop("_in")


def admit_sales(carts: DataFrame, products: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Outcome per distinct request: accepted, or rejected with the first
    failing reason, admitting in ``seq`` order per shop against live stock.

    With goods ``received`` (``tenant_id, product_id, at, quantity``), requests
    run in the order in which they came in (``received_at``), and can sell what
    was there by then."""
    checkpoint_root(carts.sparkSession)
    req = priced_requests(carts, products).checkpoint()
    demand = _demand(carts)
    stock = products.select("tenant_id", F.col("id").alias("product_id"),
                            dec(nz("opening_stock"), 14).alias("stock"))
    # Carts that pass every stock-independent rule compete for stock; carts
    # with an unknown mode never consume but still learn whether stock was short.
    competing = req.where(F.col("static_reason").isNull()).select(
        "request_id", F.when(F.lit(received is not None), F.col("received_at")).alias("at"), "seq", "mode_ok")
    cdemand = demand.join(competing, "request_id", "inner")
    total_demand = cdemand.groupBy("tenant_id", "product_id").agg(F.sum("in_cart").alias("want"))
    short = (total_demand.join(stock, ["tenant_id", "product_id"], "inner")
             .where(F.col("want") > F.col("stock")).select("tenant_id", "product_id", "stock"))
    lines = cdemand.join(short, ["tenant_id", "product_id"], "inner").select(
        "tenant_id", "request_id", "at", "seq", "mode_ok", "product_id", dec(F.col("in_cart"), 14).alias("in_cart"), "stock")
    contested = _admit_contested(lines if received is None else _with_receipts(lines, received))
    j = req.join(contested, "request_id", "left")
    reason = F.coalesce(F.col("static_reason"),
                        F.when(F.col("verdict") != "accepted", F.col("verdict")),
                        F.when(F.col("verdict").isNull() & ~F.col("mode_ok"), F.lit("bad_mode")))
    j = j.withColumn("final_reason", reason)
    ok = F.col("final_reason").isNull()
    return j.select(
        "request_id", "tenant_id", F.when(ok, "accepted").otherwise("rejected").alias("status"),
        F.col("final_reason").alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ["subtotal", "discount", "gst", "grand_total", "cash_amount", "upi_amount"]],
        "seq", "ts", "customer_name", "customer_mobile", "payment_mode", "save_customer")


def post_sales(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One outcome row per distinct till request."""
    return admit_sales(carts, products).select(*OUTCOME_COLUMNS)


def sale_id(tenant_id: Column, request_id: Column) -> Column:
    """A bill id derived from the request, so a rerun writes the same ids."""
    h = F.sha2(F.concat_ws("|", tenant_id, request_id), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def bill_number(ts: Column, request_id: Column) -> Column:
    """``BILL-yyyyMMddHHmmss-XXXX`` from the request time and a hash of its id."""
    return F.concat(F.lit("BILL-"), F.date_format(ts, "yyyyMMddHHmmss"), F.lit("-"),
                    F.upper(F.substring(F.sha2(request_id, 256), 1, 4)))


def accepted_bills(outcomes: DataFrame) -> DataFrame:
    """Bill headers to append for accepted requests (``admit_sales`` output)."""
    a = outcomes.where(F.col("status") == "accepted")
    walk_in = F.coalesce(F.col("customer_mobile"), F.lit("")) == ""
    return a.select(
        sale_id(F.col("tenant_id"), F.col("request_id")).alias("id"), "tenant_id",
        bill_number(F.col("ts"), F.col("request_id")).alias("bill_number"), F.to_date("ts").alias("bill_date"),
        F.when(walk_in & (F.coalesce(F.col("customer_name"), F.lit("")) == ""), "Walk-in Customer")
        .otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(walk_in, "0000000000").otherwise(F.col("customer_mobile")).alias("customer_mobile"),
        "payment_mode", "subtotal", "discount", "gst", "grand_total", "cash_amount", "upi_amount")


def accepted_lines(outcomes: DataFrame, carts: DataFrame) -> DataFrame:
    """Bill lines to append for accepted requests."""
    a = outcomes.where(F.col("status") == "accepted").select("request_id")
    h = distinct_requests(carts).join(a, "request_id", "left_semi")
    lines = h.select("request_id", "tenant_id", F.explode("lines").alias("l")).select(
        "request_id", "tenant_id", "l.*")
    sid = sale_id(F.col("tenant_id"), F.col("request_id"))
    return lines.select(
        sale_id(F.col("tenant_id"), F.concat_ws("#", F.col("request_id"), F.col("line_no"))).alias("id"),
        "tenant_id", sid.alias("sale_id"), "product_id", F.col("qty").alias("quantity"), "selling_price",
        dec(sale_line_total(F.col("qty"), F.col("selling_price"), F.col("discount_amt")), 12).alias("total"))


def sold_quantities(outcomes: DataFrame, carts: DataFrame) -> DataFrame:
    """``tenant_id, product_id, sold`` over all accepted requests."""
    a = outcomes.where(F.col("status") == "accepted").select("request_id")
    return _demand(carts).join(a, "request_id", "left_semi").groupBy("tenant_id", "product_id").agg(
        F.sum("in_cart").alias("sold"))


def lowered_stock(products: DataFrame, outcomes: DataFrame, carts: DataFrame) -> DataFrame:
    """The next products table: stock lowered by accepted quantities."""
    used = sold_quantities(outcomes, carts)
    j = products.join(used.withColumnRenamed("product_id", "id"), ["tenant_id", "id"], "left")
    return j.withColumn("opening_stock", dec(F.col("opening_stock") - nz("sold"), 12)).select(*products.columns)


def capture_customers(outcomes: DataFrame, customers: DataFrame) -> DataFrame:
    """New customers from accepted sales that asked to save the buyer.

    The mobile is taken exactly as sent; a mobile any customer of the shop
    already holds is skipped; the earliest accepted request per mobile names
    the customer.
    """
    a = outcomes.where((F.col("status") == "accepted") & F.coalesce(F.col("save_customer"), F.lit(False))
                       & F.col("customer_mobile").isNotNull() & (F.col("customer_mobile") != ""))
    known = customers.where(F.col("mobile").isNotNull()).select(
        "tenant_id", F.col("mobile").alias("customer_mobile")).distinct()
    fresh = a.join(known, ["tenant_id", "customer_mobile"], "left_anti")
    first = fresh.groupBy("tenant_id", "customer_mobile").agg(
        F.min(F.struct("seq", "request_id", "customer_name")).alias("f"))
    name = F.when(F.coalesce(F.col("f.customer_name"), F.lit("")) == "", "Customer").otherwise(
        F.col("f.customer_name"))
    return first.select("tenant_id", F.col("customer_mobile").alias("mobile"), name.alias("name"),
                        F.col("f.request_id").alias("source_request_id"))


def customers_with_captured(customers: DataFrame, captured: DataFrame) -> DataFrame:
    """The next customers table with captured buyers appended, active."""
    new = captured.select(sale_id(F.col("tenant_id"), F.concat(F.lit("customer#"), F.col("mobile"))).alias("id"),
                          "tenant_id", "name", "mobile", F.lit("").alias("address"), F.lit(True).alias("is_active"))
    return customers.unionByName(new)


def stock_moves(products: DataFrame, received: DataFrame, outcomes: DataFrame, carts: DataFrame) -> DataFrame:
    """Every product with its opening stock (null is 0), what was received and sold, and the stock that is left."""
    came = received.groupBy("tenant_id", "product_id").agg(F.sum(nz("quantity")).alias("received"))
    j = products.select("tenant_id", F.col("id").alias("product_id"), dec(nz("opening_stock"), 12).alias("opening"))
    j = j.join(came, ["tenant_id", "product_id"], "left").join(sold_quantities(outcomes, carts), ["tenant_id", "product_id"], "left")
    return j.select("tenant_id", "product_id", "opening", dec(nz("received")).alias("received"), dec(nz("sold")).alias("sold"),
                    dec(F.col("opening") + nz("received") - nz("sold")).alias("stock"))


# -- supplier payments -------------------------------------------------------

_FOLD = """
aggregate(
  array_sort(reqs, (a, b) -> CASE WHEN a.payment_date < b.payment_date THEN -1
                                  WHEN a.payment_date > b.payment_date THEN 1
                                  WHEN a.id < b.id THEN -1 WHEN a.id > b.id THEN 1 ELSE 0 END),
  named_struct('bal', CAST(start AS DECIMAL(15,2)),
               'out', CAST(array() AS ARRAY<STRUCT<id: STRING, reason: STRING, bal: DECIMAL(15,2)>>)),
  (acc, x) -> named_struct(
     'bal', CAST(CASE WHEN x.amount > 0 AND NOT x.wrong AND x.amount <= acc.bal + 0.01
                      THEN acc.bal - x.amount ELSE acc.bal END AS DECIMAL(15,2)),
     'out', array_append(acc.out, named_struct(
        'id', x.id,
        'reason', CASE WHEN x.amount <= 0 THEN 'non_positive' WHEN x.wrong THEN 'wrong_supplier'
                       WHEN x.amount > acc.bal + 0.01 THEN 'overpay' END,
        'bal', CAST(CASE WHEN x.amount > 0 AND NOT x.wrong AND x.amount <= acc.bal + 0.01
                         THEN acc.bal - x.amount ELSE acc.bal END AS DECIMAL(15,2))))),
  acc -> acc.out)
"""


def replay_supplier_payments(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Replay payment requests against purchase balances from zero.

    ``requests`` has (payment_id, tenant_id, purchase_id, supplier_id,
    payment_date, amount).

    Payments of one purchase apply in (payment_date, id) order; a rejected
    payment changes nothing. Each purchase's payments are folded in one
    native ``aggregate`` over its sorted list, so the fold stays in the JVM
    and the group is one purchase's payments.
    """
    pur = purchases.select("tenant_id", F.col("id").alias("purchase_id"),
                           F.col("supplier_id").alias("p_supplier"),
                           nz("total_amount").alias("start"), F.lit(True).alias("_found"))
    y = requests.select("payment_id", "tenant_id", "purchase_id", "supplier_id", "payment_date",
                        nz("amount").alias("amount"))
    j = y.join(pur, ["tenant_id", "purchase_id"], "left")
    unknown = j.where(F.col("_found").isNull()).select(
        "payment_id", "tenant_id", "purchase_id", F.lit("rejected").alias("status"),
        F.when(F.col("amount") <= 0, "non_positive").otherwise("unknown_purchase").alias("reason"),
        F.lit(None).cast("decimal(13,2)").alias("balance_after"))
    known = j.where(F.col("_found")).withColumn(
        "wrong", F.col("supplier_id").isNull() | ~F.coalesce(F.col("supplier_id") == F.col("p_supplier"), F.lit(False)))
    grouped = known.groupBy("tenant_id", "purchase_id").agg(
        F.first("start").alias("start"),
        F.collect_list(F.struct(F.col("payment_id").alias("id"), "payment_date",
                                dec(F.col("amount"), 15).alias("amount"), "wrong")).alias("reqs"))
    folded = grouped.select("tenant_id", "purchase_id", F.explode(F.expr(_FOLD)).alias("r"))
    decided = folded.select(
        F.col("r.id").alias("payment_id"), "tenant_id", "purchase_id",
        F.when(F.col("r.reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        F.col("r.reason").alias("reason"), dec(F.col("r.bal"), 13).alias("balance_after"))
    return decided.unionByName(unknown)


def purchases_with_replayed_paid(purchases: DataFrame, outcomes: DataFrame, payments: DataFrame) -> DataFrame:
    """The next purchases table: paid_amount rebuilt from accepted payments."""
    acc = outcomes.where(F.col("status") == "accepted").select("payment_id")
    paid = (payments.join(acc.withColumnRenamed("payment_id", "id"), "id", "left_semi")
            .groupBy("tenant_id", F.col("purchase_id").alias("id"))
            .agg(F.sum(nz("cash_amount") + nz("upi_amount")).alias("_paid")))
    j = purchases.join(paid, ["tenant_id", "id"], "left")
    return j.withColumn("paid_amount", dec(nz("_paid"), 12)).select(*purchases.columns)


def accepted_payment_log(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next payment log: rejected payments left out."""
    acc = outcomes.where(F.col("status") == "accepted").select(F.col("payment_id").alias("id"))
    return payments.join(acc, "id", "left_semi")
