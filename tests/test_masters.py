"""Change requests for products, suppliers, customers and expenses, on
made-up requests."""

import datetime as dt
from decimal import Decimal as D

from bahikhata.operators import masters as M
from bahikhata.sources.tables import SCHEMAS

PRODUCT_REQ = ("tenant_id string, request_id string, seq long, op string, product_id string, name string, "
               "barcode string, category string, brand string, unit string, purchase_price decimal(12,2), "
               "selling_price decimal(12,2), gst decimal(5,2), opening_stock decimal(12,2), "
               "minimum_stock decimal(12,2), default_discount decimal(12,2), is_active boolean")
CUSTOMER_REQ = ("tenant_id string, request_id string, seq long, op string, customer_id string, name string, "
                "mobile string, address string, is_active boolean")


def test_product_add_defaults_edit_replace_and_not_found(spark):
    products = spark.createDataFrame([("p1", "t1", "Old", "111", "c", "b", "Kg", D(1), D(2), D(5), D(3), D(1), D(0),
                                       True)], SCHEMAS["products"])
    req = spark.createDataFrame([
        ("t1", "a1", 1, "add", None, "  Tea\t", "  ", None, None, None, None, D(10), None, None, None, None, None),
        ("t1", "e1", 2, "edit", "p1", "First", "222", None, None, "Pcs", D(1), D(2), D(5), D(3), D(1), D(0), False),
        ("t1", "e2", 3, "edit", "p1", "Second", None, None, None, "Pcs", D(1), D(2), D(5), D(3), D(1), D(0), True),
        ("t1", "e3", 4, "edit", "p9", "X", None, None, None, None, None, None, None, None, None, None, None),
        ("t1", "a2", 5, "add", None, "   ", None, None, None, None, None, None, None, None, None, None, None)],
        PRODUCT_REQ)
    out, nxt = M.product_changes(req, products)
    got = {r.request_id: (r.status, r.reason) for r in out.collect()}
    assert got == {"a1": ("applied", None), "e1": ("applied", None), "e2": ("applied", None),
                   "e3": ("rejected", "not_found"), "a2": ("rejected", "name_required")}
    rows = {r.name: r for r in nxt.collect()}
    assert set(rows) == {"Tea", "Second"}
    assert rows["Tea"].barcode is None and rows["Tea"].unit == "Pcs" and rows["Tea"].opening_stock == D(0)
    assert rows["Tea"].is_active and rows["Second"].barcode is None and rows["Second"].category is None


def test_customer_mobiles_stay_unique_in_order(spark):
    customers = spark.createDataFrame([("c1", "t1", "A", "111", None, True), ("c2", "t1", "B", "222", None, True)],
                                      SCHEMAS["customers"])
    req = spark.createDataFrame([
        ("t1", "r1", 1, "edit", "c1", "A", "222", "", True),   # taken by c2
        ("t1", "r2", 2, "edit", "c2", "B", "333", "", True),   # frees 222
        ("t1", "r3", 3, "edit", "c1", "A", "222", "", True),   # now free
        ("t1", "r4", 4, "add", None, "N", " 111 ", "", None),  # freed by r3
        ("t1", "r5", 5, "add", None, "M", "333", "", None)],   # taken by c2
        CUSTOMER_REQ)
    out, nxt = M.customer_changes(req, customers)
    got = {r.request_id: (r.status, r.reason) for r in out.collect()}
    assert got == {"r1": ("rejected", "mobile_taken"), "r2": ("applied", None), "r3": ("applied", None),
                   "r4": ("applied", None), "r5": ("rejected", "mobile_taken")}
    mobiles = sorted(r.mobile for r in nxt.collect())
    assert mobiles == ["111", "222", "333"]


def test_expense_add_and_delete(spark):
    expenses = spark.createDataFrame([("x1", "t1", dt.date(2024, 1, 1), "Rent", D(0), None)], SCHEMAS["expenses"])
    req = spark.createDataFrame([
        ("t1", "r1", 1, "delete", "x1", None, None, None, None),
        ("t1", "r2", 2, "delete", "x9", None, None, None, None),
        ("t1", "r3", 3, "add", None, dt.date(2024, 1, 2), " Tea ", D(5), "x"),
        ("t1", "r4", 4, "add", None, dt.date(2024, 1, 2), "  ", D(5), None),
        ("t1", "r5", 5, "add", None, dt.date(2024, 1, 2), "Tea", D(0), None)],
        "tenant_id string, request_id string, seq long, op string, expense_id string, expense_date date, "
        "expense_type string, amount decimal(12,2), remarks string")
    out, nxt = M.expense_changes(req, expenses)
    got = {r.request_id: (r.status, r.reason) for r in out.collect()}
    assert got == {"r1": ("applied", None), "r2": ("rejected", "not_found"), "r3": ("applied", None),
                   "r4": ("rejected", "type_required"), "r5": ("rejected", "amount_not_positive")}
    assert [(r.expense_type, r.amount) for r in nxt.collect()] == [("Tea", D("5.00"))]
