"""Till pricing, buyer matching and stock checks against SQL; ordered
admission and payment replay against sequential models of the rules."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from bahikhata.operators import posting as P
from bahikhata.plans import changes
from bahikhata.sources.tables import Tables

from .conftest import assert_matches_sql

MODES = {"Cash", "UPI", "Card", "Mixed"}
CENT = Decimal("0.01")


def r2(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def nz(x):
    return Decimal(0) if x is None or (isinstance(x, float) and pd.isna(x)) else Decimal(x)


def judge_cart(r, stock):
    """The rules for one till request, one by one; an accepted one lowers ``stock``."""
    lines = list(r["lines"]) if r["lines"] is not None else []
    t = r.tenant_id
    totals = [r2(nz(l["qty"]) * max(nz(l["selling_price"]) - nz(l["discount_amt"]), Decimal(0)))
              for l in lines]
    subtotal = sum(totals, Decimal(0))
    tax = sum((lt * nz(l["gst"]) / 100 for lt, l in zip(totals, lines)), Decimal(0))
    disc = min(nz(r["discount"]), subtotal)
    grand = r2(subtotal - disc + tax)
    want = {}
    for l in lines:
        if l["product_id"] is not None:
            want[l["product_id"]] = want.get(l["product_id"], Decimal(0)) + nz(l["qty"])
    if not lines:
        reason = "empty_cart"
    elif r.payment_mode == "Mixed" and abs(nz(r.cash_amount) + nz(r.upi_amount) - grand) > CENT:
        reason = "bad_split"
    elif any(nz(l["qty"]) <= 0 or (t, l["product_id"]) not in stock for l in lines):
        reason = "bad_line"
    elif any(q > stock[(t, p)] for p, q in want.items()):
        reason = "insufficient_stock"
    elif r.payment_mode not in MODES:
        reason = "bad_mode"
    else:
        reason = None
        for p, q in want.items():
            stock[(t, p)] -= q
    return reason, grand if reason is None else None


def tables(folder):
    carts = pd.read_parquet(os.path.join(folder, "carts.parquet")).drop_duplicates("request_id", keep="first")
    prods = pd.read_parquet(os.path.join(folder, "products.parquet"))
    return carts, {(t, i): nz(s) for t, i, s in zip(prods.tenant_id, prods.id, prods.opening_stock)}


def model_post_sales(folder):
    """Sequential model: per shop in seq order."""
    carts, stock = tables(folder)
    return {r.request_id: judge_cart(r, stock) for _, r in carts.sort_values(["tenant_id", "seq"]).iterrows()}


def judge_supplier_bill(r, stock, suppliers):
    """The lines of a supplier bill if it is accepted, else none; these raise ``stock``."""
    lines = [l for l in r["lines"] if l["product_id"] is not None and nz(l["quantity"]) != 0]
    total = sum((r2(max(nz(l["quantity"]) * nz(l["purchase_price"]) - nz(l["discount"]), Decimal(0)) * (1 + nz(l["gst"]) / 100)
                    + nz(l["transport"])) for l in lines), Decimal(0))
    if (not lines or (r.tenant_id, r.supplier_id) not in suppliers or any((r.tenant_id, l["product_id"]) not in stock for l in lines)
            or nz(r.cash_amount) + nz(r.upi_amount) > total + CENT):
        return []
    for l in lines:
        stock[r.tenant_id, l["product_id"]] += nz(l["quantity"])
    return lines


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_documents_on_one_stock_equal_a_sequential_model(spark, request, which, tmp_path):
    folder, out = request.getfixturevalue(which), str(tmp_path / "books")
    t = Tables(spark, folder)
    moves = changes.post_documents(t.carts, t.supplier_bills, t.products, t.suppliers, t.customers, out)
    carts, stock = tables(folder)
    opening = dict(stock)
    bills = pd.read_parquet(os.path.join(folder, "supplier_bills.parquet"))
    sup = pd.read_parquet(os.path.join(folder, "suppliers.parquet"))
    suppliers = set(zip(sup.tenant_id, sup.id))
    events = [((r.entered_at, 0, 0, r.request_id), r) for _, r in bills.iterrows()]
    events += [((r.received_at, 1, r.seq, r.request_id), r) for _, r in carts.iterrows()]
    received, reasons, accepted = {}, {}, 0
    for key, r in sorted(events, key=lambda e: e[0]):
        if key[1]:
            reasons[r.request_id] = judge_cart(r, stock)[0]
            continue
        lines = judge_supplier_bill(r, stock, suppliers)
        accepted += len(lines)
        for l in lines:
            received[r.tenant_id, l["product_id"]] = received.get((r.tenant_id, l["product_id"]), 0) + l["quantity"]
    got = {(r.tenant_id, r.product_id): (r.opening, r.received, r.sold, r.stock) for r in moves.collect()}
    assert got == {k: (opening[k], received.get(k, 0), opening[k] + received.get(k, 0) - stock[k], stock[k]) for k in stock}
    books = changes.committed(spark, out)
    assert {r.request_id: r.reason for r in books["outcomes"].collect()} == reasons
    assert {(r.tenant_id, r.id): r.opening_stock for r in books["products"].collect()} == stock
    assert books["new_purchases"].count() == accepted > 0
    assert books["new_bills"].count() == sum(r is None for r in reasons.values()) > 0


def _cart(rid, seq, lines, mode="Cash", tenant="t1"):
    # Made-up till requests for the test.
    return (rid, tenant, seq, dt.datetime(2024, 3, 1, 10, 0, seq), dt.datetime(2024, 3, 1, 10, 0, seq),
            "", "", mode, Decimal(0), None, None, False,
            [(i + 1, pid, pid, Decimal(q), Decimal("10.00"), Decimal("5.00"), Decimal(0))
             for i, (pid, q) in enumerate(lines)])


def test_admission_skips_rejected_demand(spark):
    """Stock a = 5, b = 1; carts (3a, 2b), (4a), (2a), (1a, 1b)."""
    from bahikhata.sources.tables import SCHEMAS
    carts = spark.createDataFrame([
        _cart("r1", 1, [("a", 3), ("b", 2)]), _cart("r2", 2, [("a", 4)]),
        _cart("r3", 3, [("a", 2)]), _cart("r4", 4, [("a", 1), ("b", 1)])], SCHEMAS["carts"])
    products = spark.createDataFrame(
        [(p, "t1", p, None, None, None, "Pcs", Decimal(1), Decimal(10), Decimal(5), Decimal(s), Decimal(1),
          Decimal(0), True) for p, s in (("a", 5), ("b", 1))], SCHEMAS["products"])
    got = {r.request_id: (r.status, r.reason) for r in P.post_sales(carts, products).collect()}
    assert got == {"r1": ("rejected", "insufficient_stock"), "r2": ("accepted", None),
                   "r3": ("rejected", "insufficient_stock"), "r4": ("accepted", None)}
    outcomes = P.admit_sales(carts, products)
    stock = {r.id: r.opening_stock for r in P.lowered_stock(products, outcomes, carts).collect()}
    assert stock == {"a": Decimal("0.00"), "b": Decimal("0.00")}


def test_goods_can_be_sold_from_the_instant_they_came_in(spark):
    """Stock a = 1; carts of 2 at seconds 1, 3 and 5, and 3 received at second 3: reject, accept, accept."""
    from bahikhata.sources.tables import SCHEMAS
    carts = spark.createDataFrame([_cart(f"r{i}", i, [("a", 2)]) for i in (1, 3, 5)], SCHEMAS["carts"])
    products = spark.createDataFrame([("a", "t1", "a", None, None, None, "Pcs", Decimal(1), Decimal(10), Decimal(5), Decimal(1), Decimal(1),
                                       Decimal(0), True)], SCHEMAS["products"])
    came = spark.createDataFrame([("t1", "a", dt.datetime(2024, 3, 1, 10, 0, 3), Decimal(3))],
                                 "tenant_id string, product_id string, at timestamp, quantity decimal(12,2)")
    got = {r.request_id: r.reason for r in P.admit_sales(carts, products, came).collect()}
    assert got == {"r1": "insufficient_stock", "r3": None, "r5": None}


def test_replay_accepts_smaller_payment_after_rejection(spark):
    """Balance 100; payments 60, 50, 30, 10.01 give accept, reject, accept, accept."""
    from bahikhata.sources.tables import SCHEMAS
    purchases = spark.createDataFrame([(
        "p1", "t1", dt.date(2024, 1, 1), "s1", "x", Decimal(1), Decimal(100), Decimal(0), Decimal(0), Decimal(0),
        Decimal(100), Decimal(0), None, "B1")], SCHEMAS["purchases"])
    pays = spark.createDataFrame([
        (f"y{i}", "t1", "p1", "s1", dt.date(2024, 1, 2 + i), Decimal(a))
        for i, a in enumerate(["60", "50", "30", "10.01"])],
        "payment_id string, tenant_id string, purchase_id string, supplier_id string, payment_date date, "
        "amount decimal(13,2)")
    got = {r.payment_id: (r.status, r.balance_after)
           for r in P.replay_supplier_payments(pays, purchases).collect()}
    assert got == {"y0": ("accepted", Decimal("40.00")), "y1": ("rejected", Decimal("40.00")),
                   "y2": ("accepted", Decimal("10.00")), "y3": ("accepted", Decimal("-0.01"))}


def test_posted_bills_store_and_reconcile(spark, odd_dir):
    """Accepted sales written as bill tables read back typed and reconcile."""
    import tempfile

    from bahikhata.operators import quality
    from bahikhata.sources.tables import Tables, append_table, read_table
    t = Tables(spark, odd_dir)
    outcomes = P.admit_sales(t.carts, t.products)
    out = tempfile.mkdtemp(prefix="posted-")
    append_table(P.accepted_bills(outcomes), out, "bills")
    append_table(P.accepted_lines(outcomes, t.carts), out, "bill_lines")
    bills, lines = read_table(spark, out, "bills"), read_table(spark, out, "bill_lines")
    accepted = outcomes.where("status = 'accepted'").count()
    assert bills.count() == accepted and bills.select("id").distinct().count() == accepted
    issues = quality.bill_reconciliation(bills, lines).collect()
    assert [r.issues for r in issues if set(r.issues) & {"subtotal", "tender", "mode", "no_lines"}] == []
    assert bills.where("bill_number NOT RLIKE '^BILL-[0-9]{14}-[0-9A-F]{4}$'").count() == 0


def test_replay_rebuilds_paid_and_log(spark):
    from bahikhata.sources.tables import SCHEMAS
    purchases = spark.createDataFrame([(
        "p1", "t1", dt.date(2024, 1, 1), "s1", "x", Decimal(1), Decimal(100), Decimal(0), Decimal(0), Decimal(0),
        Decimal(100), Decimal(77), None, "B1")], SCHEMAS["purchases"])
    log = spark.createDataFrame([
        (f"y{i}", "t1", "p1", "s1", dt.date(2024, 1, 2 + i), Decimal(a), Decimal(0), Decimal(a))
        for i, a in enumerate(["60", "50", "30"])], SCHEMAS["supplier_payments"])
    reqs = log.selectExpr("id AS payment_id", "tenant_id", "purchase_id", "supplier_id", "payment_date",
                          "cash_amount + upi_amount AS amount")
    outcomes = P.replay_supplier_payments(reqs, purchases)
    paid = P.purchases_with_replayed_paid(purchases, outcomes, log).collect()
    assert [r.paid_amount for r in paid] == [Decimal("90.00")]
    assert sorted(r.id for r in P.accepted_payment_log(log, outcomes).collect()) == ["y0", "y2"]
