"""Properties that must hold whatever the data: exact payment shares, days
adding up to months, shops isolated from each other, and results independent
of how the input is partitioned."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bahikhata.operators import quality, reports
from bahikhata.sources.tables import SCHEMAS, Tables

from .conftest import spark_rows

cents = st.integers(min_value=0, max_value=10_000_000).map(lambda c: Decimal(c) / 100)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(paid=st.lists(cents, min_size=1, max_size=6), totals=st.lists(cents, min_size=1, max_size=6))
def test_shares_add_up_exactly(spark, paid, totals):
    n = min(len(paid), len(totals))
    rows = [(f"p{i}", "t1", dt.date(2024, 1, 1), "s1", "x", Decimal(1), Decimal(1), Decimal(0), Decimal(0),
             Decimal(0), totals[i], paid[i], None, "B1") for i in range(n)]
    shares = quality.payment_allocation(spark.createDataFrame(rows, SCHEMAS["purchases"])).collect()
    amount, weight = sum(paid[:n]), sum(totals[:n])
    got = sum(r.share for r in shares)
    assert got == (amount if amount > 0 and weight > 0 else 0)


def test_days_add_up_to_months(spark, odd_dir):
    bills = Tables(spark, odd_dir).bills
    days = reports.sales_by_period(bills, "2023-01-01", "2024-12-31", "day")
    rolled = days.groupBy("tenant_id", F.substring("period", 1, 7).alias("period")).agg(
        F.sum("cash_received").cast("decimal(18,2)").alias("cash_received"),
        F.sum("upi_received").cast("decimal(18,2)").alias("upi_received"),
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"), F.sum("bills").alias("bills"))
    months = reports.sales_by_period(bills, "2023-01-01", "2024-12-31", "month")
    assert spark_rows(rolled) == spark_rows(months)


def test_other_shop_with_same_ids_changes_nothing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    # A made-up twin shop whose rows reuse every id of the existing shops.
    def twin(df):
        return df.withColumn("tenant_id", F.lit("twin-shop"))
    base = reports.supplier_ledger(t.suppliers, t.purchases)
    mixed = reports.supplier_ledger(t.suppliers.unionByName(twin(t.suppliers)),
                                    t.purchases.unionByName(twin(t.purchases)))
    assert spark_rows(mixed.where("tenant_id <> 'twin-shop'")) == spark_rows(base)
    tenants = t.tenants.unionByName(t.tenants.limit(1).withColumn("id", F.lit("twin-shop")))
    pl = reports.profit_loss(tenants, t.bills.unionByName(twin(t.bills)), t.purchases.unionByName(twin(t.purchases)),
                             t.expenses.unionByName(twin(t.expenses)), "2024-01-01", "2024-12-31")
    assert spark_rows(pl.where("tenant_id <> 'twin-shop'")) == spark_rows(
        reports.profit_loss(t.tenants, t.bills, t.purchases, t.expenses, "2024-01-01", "2024-12-31"))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    a = reports.top_products(t.bills, t.bill_lines, t.products, "2024-01-01", "2024-03-31")
    b = reports.top_products(t.bills.repartition(13), t.bill_lines.repartition(7, "product_id"),
                             t.products.repartition(3), "2024-01-01", "2024-03-31")
    assert spark_rows(a) == spark_rows(b)
    c = reports.sales_report(t.bills, "2024-01-01", "2024-03-31")
    d = reports.sales_report(t.bills.repartition(11, "customer_mobile"), "2024-01-01", "2024-03-31")
    assert spark_rows(c) == spark_rows(d)


def _model_admission(stock, carts):
    """Sequential model of admission: per shop, in seq order."""
    stock = dict(stock)
    out = {}
    for rid, tenant, seq, mode, lines in sorted(carts, key=lambda c: (c[1], c[2])):
        want = {}
        for pid, q in lines:
            want[pid] = want.get(pid, 0) + q
        if not lines:
            out[rid] = "empty_cart"
        elif any(q <= 0 or (tenant, pid) not in stock for pid, q in lines):
            out[rid] = "bad_line"
        elif any(q > stock[(tenant, pid)] for pid, q in want.items()):
            out[rid] = "insufficient_stock"
        elif mode not in ("Cash", "UPI", "Card", "Mixed"):
            out[rid] = "bad_mode"
        else:
            out[rid] = None
            for pid, q in want.items():
                stock[(tenant, pid)] -= q
    return out


cart_st = st.tuples(st.sampled_from(["t1", "t2"]), st.sampled_from(["Cash", "UPI", "Card", "Bad"]),
                    st.lists(st.tuples(st.sampled_from(["a", "b", "c", "zz"]), st.integers(-1, 4)), max_size=3))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stocks=st.lists(st.integers(0, 6), min_size=6, max_size=6), carts=st.lists(cart_st, max_size=12))
def test_admission_equals_sequential_model(spark, stocks, carts):
    from bahikhata.operators import posting
    keys = [(t, p) for t in ("t1", "t2") for p in ("a", "b", "c")]
    stock = {k: Decimal(s) for k, s in zip(keys, stocks)}
    products = spark.createDataFrame(
        [(p, t, p, None, None, None, "Pcs", Decimal(1), Decimal(10), Decimal(0), s, Decimal(1), Decimal(0), True)
         for (t, p), s in stock.items()], SCHEMAS["products"])
    # Made-up till requests for the test.
    rows, model_in = [], []
    for i, (tenant, mode, lines) in enumerate(carts):
        rid = f"r{i}"
        rows.append((rid, tenant, i, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "", "", mode, Decimal(0),
                     None, None, False, [(j + 1, p, p, Decimal(q), Decimal(10), Decimal(0), Decimal(0))
                                         for j, (p, q) in enumerate(lines)]))
        model_in.append((rid, tenant, i, mode, [(p, Decimal(q)) for p, q in lines]))
    if not rows:
        return
    got = {r.request_id: r.reason for r in posting.post_sales(
        spark.createDataFrame(rows, SCHEMAS["carts"]), products).collect()}
    assert got == _model_admission(stock, model_in)


pay_st = st.tuples(st.sampled_from(["p1", "p2", "p9", None]), st.sampled_from(["s1", "s2", None]),
                   st.integers(0, 5), st.integers(-2000, 8000))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(totals=st.tuples(st.integers(0, 9000), st.integers(0, 9000)), pays=st.lists(pay_st, max_size=10))
def test_payment_replay_equals_sequential_model(spark, totals, pays):
    from bahikhata.operators import posting
    purchases = spark.createDataFrame(
        [(pid, "t1", dt.date(2024, 1, 1), "s1", "x", Decimal(1), Decimal(1), Decimal(0), Decimal(0), Decimal(0),
          Decimal(tot) / 100, Decimal(0), None, None) for pid, tot in zip(("p1", "p2"), totals)],
        SCHEMAS["purchases"])
    if not pays:
        return
    reqs = [(f"y{i}", "t1", pid, sup, dt.date(2024, 1, 2 + day), Decimal(cents) / 100)
            for i, (pid, sup, day, cents) in enumerate(pays)]
    got = {r.payment_id: (r.reason, r.balance_after) for r in posting.replay_supplier_payments(
        spark.createDataFrame(reqs, "payment_id string, tenant_id string, purchase_id string, supplier_id string, "
                                    "payment_date date, amount decimal(13,2)"), purchases).collect()}
    balance = {"p1": Decimal(totals[0]) / 100, "p2": Decimal(totals[1]) / 100}
    want = {}
    for pay_id, _, pid, sup, day, amt in sorted(reqs, key=lambda r: (r[4], r[0])):
        if amt <= 0:
            reason = "non_positive"
        elif pid not in balance:
            reason = "unknown_purchase"
        elif sup != "s1":
            reason = "wrong_supplier"
        elif amt > balance[pid] + Decimal("0.01"):
            reason = "overpay"
        else:
            reason = None
            balance[pid] -= amt
        want[pay_id] = (reason, balance.get(pid))
    assert got == want


change_st = st.tuples(st.sampled_from(["add", "edit"]), st.sampled_from(["c1", "c2", "c3", "c9"]),
                      st.sampled_from(["111", "222", "333", " 222", "", None]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(change_st, max_size=8))
def test_customer_changes_keep_mobiles_unique_in_order(spark, changes):
    from bahikhata.operators import masters
    customers = spark.createDataFrame([("c1", "t1", "A", "111", None, True), ("c2", "t1", "B", "222", None, True),
                                       ("c3", "t1", "C", None, None, True)], SCHEMAS["customers"])
    if not changes:
        return
    # Made-up change requests for the test.
    rows = [("t1", f"r{i}", i, op, None if op == "add" else cid, f"N{i}", mobile, "", True)
            for i, (op, cid, mobile) in enumerate(changes)]
    req = spark.createDataFrame(rows, "tenant_id string, request_id string, seq long, op string, "
                                      "customer_id string, name string, mobile string, address string, "
                                      "is_active boolean")
    out, nxt = masters.customer_changes(req, customers)
    got = {r.request_id: r.reason for r in out.collect()}
    holder = {"c1": "111", "c2": "222", "c3": None}
    want = {}
    for _, rid, _, op, cid, _, mobile, _, _ in rows:
        target = f"new-{rid}" if op == "add" else cid
        m = (mobile or "").strip() or None
        if op == "edit" and cid not in holder:
            want[rid] = "not_found"
        elif m is not None and any(v == m and k != target for k, v in holder.items()):
            want[rid] = "mobile_taken"
        else:
            want[rid] = None
            holder[target] = m
    assert got == want
    mobiles = [r.mobile for r in nxt.collect() if r.mobile is not None]
    assert len(mobiles) == len(set(mobiles))
