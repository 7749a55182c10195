"""Retirement, purge, scan resolution and label layout on small made-up
request tables, including requests for rows that do not exist."""

import datetime as dt
from decimal import Decimal

from bahikhata.operators import catalog
from bahikhata.sources.tables import SCHEMAS


def _product(spark, rows):
    return spark.createDataFrame(
        [(pid, t, name, code, None, None, "Pcs", Decimal(1), Decimal(price), Decimal(5), Decimal(1), Decimal(1),
          Decimal(0), active) for pid, t, name, code, price, active in rows], SCHEMAS["products"])


def test_retire_products_with_unknown_request(spark):
    products = _product(spark, [("p1", "t1", "A", None, 10, True), ("p2", "t1", "B", None, 10, True)])
    lines = spark.createDataFrame([("l1", "t1", "b1", "p1", Decimal(1), Decimal(1), Decimal(1))],
                                  SCHEMAS["bill_lines"])
    purchases = spark.createDataFrame([], SCHEMAS["purchases"])
    requests = spark.createDataFrame([("t1", "p1"), ("t1", "p2"), ("t1", "p9"), ("t2", "p1")],
                                     "tenant_id string, product_id string")
    got = {(r.tenant_id, r.product_id): r.action
           for r in catalog.retire_products(requests, products, lines, purchases).collect()}
    assert got == {("t1", "p1"): "deactivated", ("t1", "p2"): "deleted", ("t1", "p9"): "not_found",
                   ("t2", "p1"): "not_found"}
    nxt = catalog.apply_retirement(products, catalog.retire_products(requests, products, lines, purchases),
                                   "product_id")
    assert {(r.id, r.is_active) for r in nxt.collect()} == {("p1", False)}


def test_retire_customers_blank_mobile_never_in_use(spark):
    customers = spark.createDataFrame([("c1", "t1", "A", " ", None, True), ("c2", "t1", "B", "98", None, True)],
                                      SCHEMAS["customers"])
    bills = spark.createDataFrame(
        [(f"b{i}", "t1", f"N{i}", dt.date(2024, 1, 1), "x", m, "Cash", *[Decimal(0)] * 6)
         for i, m in enumerate([" ", "98"])], SCHEMAS["bills"])
    req = customers.selectExpr("tenant_id", "id AS customer_id")
    got = {r.customer_id: r.action for r in catalog.retire_customers(req, customers, bills).collect()}
    assert got == {"c1": "deleted", "c2": "deactivated"}


def test_purge_counts_only_listed_shops(spark):
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in catalog.BUSINESS_TABLES}
    tables["products"] = _product(spark, [("p1", "t1", "A", None, 1, True), ("p2", "t2", "B", None, 1, True)])
    purge = spark.createDataFrame([("t1",), ("t1",)], "tenant_id string")
    got = {r.table_name: (r.removed, r.kept) for r in catalog.tenant_purge(purge, tables).collect()}
    assert got["products"] == (1, 1)
    assert got["bills"] == (0, 0)
    assert {r.id for r in catalog.without_purged(tables["products"], purge).collect()} == {"p2"}


def test_scan_resolution(spark):
    products = _product(spark, [("p2", "t1", "A", "890", 1, True), ("p1", "t1", "B", "890", 1, True),
                                ("p3", "t1", "C", "777", 1, False), ("p4", "t1", "D", "890.0", 1, True)])
    scans = spark.createDataFrame([("t1", " 890 "), ("t1", "  "), ("t1", "777"), ("t1", "890"), ("t2", "890")],
                                  "tenant_id string, scan string")
    got = {(r.tenant_id, r.scan): (r.result, r.product_id) for r in catalog.barcode_resolve(scans, products).collect()}
    assert got == {("t1", " 890 "): ("found", "p1"), ("t1", "  "): ("blank", None), ("t1", "777"): ("unknown", None),
                   ("t1", "890"): ("found", "p1"), ("t2", "890"): ("unknown", None)}
