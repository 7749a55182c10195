"""Jobs that change tables: what they store must follow from their outcomes."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from bahikhata.operators.mobiles import taken_mobiles
from bahikhata.plans import changes
from bahikhata.sources.tables import SCHEMAS, Tables


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="changes-"), "run")


def test_posted_sales_are_stored_and_a_rerun_stores_the_same(spark, small_dir):
    t = Tables(spark, small_dir)
    runs = []
    for out in (folder(), folder()):
        accepted = changes.post_sales(t.carts, t.products, t.customers, out).where("status = 'accepted'")
        bills, lines, products = (changes.committed(spark, out)[n] for n in ("new_bills", "new_bill_lines", "products"))
        assert bills.count() == accepted.count() > 0
        assert lines.join(bills, lines.sale_id == bills.id, "left_anti").count() == 0
        sold = lines.join(t.products, lines.product_id == t.products.id, "left_semi").agg(F.sum("quantity")).first()[0]
        before, after = (p.agg(F.sum("opening_stock")).first()[0] for p in (t.products, products))
        assert before - after == sold
        runs.append({tuple(r) for r in bills.collect()})
    assert runs[0] == runs[1]


def test_retired_products_leave_or_turn_inactive(spark, small_dir):
    t, out = Tables(spark, small_dir), folder()
    requests = t.products.select("tenant_id", F.col("id").alias("product_id"))
    done = {r.product_id: r.action for r in
            changes.retire_products(requests, t.products, t.bill_lines, t.purchases, out).collect()}
    left = {r.id: r.is_active for r in changes.committed(spark, out)["products"].collect()}
    assert left == {p: False for p, action in done.items() if action == "deactivated"}


def test_purged_shops_leave_every_table(spark, small_dir):
    t, out = Tables(spark, small_dir), folder()
    purge = t.tenants.orderBy("id").limit(2).select(F.col("id").alias("tenant_id"))
    tables = {n: getattr(t, n) for n in changes.catalog.BUSINESS_TABLES}
    for r in changes.tenant_purge(purge, tables, out).collect():
        assert changes.committed(spark, out)[r.table_name].count() == r.kept


def test_mobiles_are_taken_in_turn_as_one_by_one(spark):
    draw, shops = random.Random(8), [f"t{i}" for i in range(40)]
    held = [(t, c, draw.choice("12345") if draw.random() < 0.7 else None) for t in shops for c in "abcd"]
    asked = [(t, turn, draw.choice("abcdef"), draw.choice(["1", "2", "3", "4", "5", None])) for t in shops for turn in range(12)]
    asked += [("hot", turn, f"new{turn}", "1") for turn in range(300)]
    want, mobile = set(), {(t, c): m for t, c, m in held}
    for t, turn, c, m in asked:
        if m and any(o == m for (shop, other), o in mobile.items() if shop == t and other != c):
            want.add((t, turn))
        else:
            mobile[t, c] = m
    got = taken_mobiles(spark.createDataFrame(asked, "tenant_id string, turn int, target string, mobile string"),
                        spark.createDataFrame(held, "tenant_id string, target string, mobile string"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 400


def rows(spark, schema: str, *values):
    return spark.createDataFrame(list(values), schema)


def test_a_run_that_is_cut_short_leaves_nothing_to_read(spark):
    out = folder()
    outcomes = rows(spark, "id long", (1,), (2,))
    table = rows(spark, "id long", (3,))

    def fails(decided):
        return {"first": table, "second": table.select(F.raise_error(F.lit("made to fail")).cast("string").alias("id"))}

    assert changes.committed(spark, out) == {}
    with pytest.raises(Exception, match="made to fail"):
        changes.store(outcomes, fails, out)
    assert changes.committed(spark, out) == {}
    changes.store(outcomes, lambda d: {"first": table}, out)
    with pytest.raises(Exception, match="made to fail"):
        changes.store(outcomes, fails, out)
    kept = changes.committed(spark, out)
    assert sorted(kept) == ["first", "outcomes"] and [r.id for r in kept["first"].collect()] == [3]


def test_edits_of_masters_reach_their_tables(spark):
    out = folder()
    head = "tenant_id string, request_id string, seq long, op string, "
    products = rows(spark, SCHEMAS["products"], ("a", "t", "old", *[None] * 11))
    edit = products.select("tenant_id", F.lit("r").alias("request_id"), F.lit(1).alias("seq"), F.lit("edit").alias("op"),
                           F.col("id").alias("product_id"), F.lit(" new ").alias("name"), *products.columns[3:])
    changes.product_changes(edit, products, out)
    assert [r.name for r in changes.committed(spark, out)["products"].collect()] == ["new"]

    suppliers = rows(spark, SCHEMAS["suppliers"], ("s", "t", "Om", None, None, None, True))
    add = rows(spark, head + "supplier_id string, name string, mobile string, address string, gst_number string, is_active boolean",
               ("t", "r", 1, "add", None, "Jai", "98", None, None, None))
    changes.supplier_changes(add, suppliers, out)
    assert sorted(r.name for r in changes.committed(spark, out)["suppliers"].collect()) == ["Jai", "Om"]

    customers = rows(spark, SCHEMAS["customers"], ("c", "t", "Asha", "98", None, True))
    add = rows(spark, head + "customer_id string, name string, mobile string, address string, is_active boolean",
               ("t", "r1", 1, "add", None, "Ravi", "98", None, None), ("t", "r2", 2, "add", None, "Mina", "99", None, None))
    changes.customer_changes(add, customers, out)
    assert sorted(r.name for r in changes.committed(spark, out)["customers"].collect()) == ["Asha", "Mina"]

    expenses = rows(spark, SCHEMAS["expenses"], ("e", "t", dt.date(2024, 1, 1), "Rent", Decimal(5), None))
    both = rows(spark, head + "expense_id string, expense_date date, expense_type string, amount decimal(12,2), remarks string",
                ("t", "r1", 1, "delete", "e", None, None, None, None), ("t", "r2", 2, "add", None, dt.date(2024, 1, 2), "Tea", Decimal(3), None))
    changes.expense_changes(both, expenses, out)
    assert [r.expense_type for r in changes.committed(spark, out)["expenses"].collect()] == ["Tea"]


def test_periods_codes_and_new_shops_are_stored(spark):
    out, now = folder(), dt.datetime(2024, 5, 1, 10)
    subscriptions = rows(spark, SCHEMAS["subscriptions"])
    renew = rows(spark, "tenant_id string, request_id string, seq long, ts timestamp, op string, plan string, days int, status string",
                 ("t", "r", 1, now, "renew", "monthly", 30, None))
    changes.subscription_changes(renew, subscriptions, out)
    assert [r.current_period_end for r in changes.committed(spark, out)["subscriptions"].collect()] == [dt.date(2024, 5, 31)]

    # A code made up for the test.
    keys = rows(spark, "code string, plan string, days int, used_by_tenant_id string, used_at timestamp, created_at timestamp",
                ("0A1B-0000-0000-0001", "yearly", 365, None, None, now))
    claim = rows(spark, "tenant_id string, request_id string, seq long, ts timestamp, code string", ("t", "r", 1, now, " 0a1b-0000-0000-0001"))
    changes.license_redeem(claim, keys, subscriptions, out)
    books = changes.committed(spark, out)
    assert [r.used_by_tenant_id for r in books["license_keys"].collect()] == ["t"] and books["subscriptions"].count() == 1

    texts = "shop_name string, address string, mobile string, gst_number string, footer_message string, terms string"
    register = rows(spark, f"request_id string, seq long, ts timestamp, op string, tenant_id string, {texts}, feed_enabled boolean",
                    ("r", 1, now, "register", None, " Om Stores ", *[None] * 6))
    changes.tenant_changes(register, rows(spark, SCHEMAS["tenants"]), out)
    shop = changes.committed(spark, out)["tenants"].first()
    assert (shop.shop_name, len(shop.installation_id), shop.feed_enabled) == ("Om Stores", 12, False)
