"""Accounting-export jobs against a direct reading of every document with
ElementTree, and the merge rules against small made-up uploads."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pyarrow as pa
import pytest

from bahikhata.operators import imports as I
from bahikhata.plans import imports as J
from bahikhata.sources import tally
from bahikhata.sources.tables import SCHEMAS

# Unicode White_Space characters.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


def strip(s):
    return (s or "").strip(WS)


def lead(text):
    m = re.match(r"[-0-9.]+", strip(text))
    if not m:
        return Decimal(0), False
    try:
        return Decimal(m.group()), False
    except InvalidOperation:
        return Decimal(0), True


def q2(x):
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def model(folder):
    files = pd.read_parquet(os.path.join(folder, "tally_files.parquet"))
    stock, ledgers, errors = {}, {}, {}
    for f in files.itertuples():
        tag = "STOCKITEM" if f.kind == "stock_items" else "LEDGER"
        try:
            root = ET.fromstring(f.content or "")
        except ET.ParseError:
            errors[f.file_id] = "malformed"
            continue
        items = list(root.iter(tag))
        if not items:
            errors[f.file_id] = "no_items"
            continue
        for n, el in enumerate(items, 1):
            name = strip(el.get("NAME"))
            if not name:
                continue
            if tag == "STOCKITEM":
                qty, bad = lead(el.findtext("OPENINGBALANCE"))
                qty = q2(qty)
                rate, _ = lead(strip(el.findtext("OPENINGRATE")).split("/")[0])
                if rate == 0 and qty != 0:
                    try:
                        rate = abs(Decimal(strip(el.findtext("OPENINGVALUE")))) / qty
                    except InvalidOperation:
                        pass
                heads, gst = set(), Decimal(0)
                for r in el.iter("RATEDETAILS.LIST"):
                    h = strip(r.findtext("GSTRATEDUTYHEAD")).upper()
                    heads.add(h)
                    if h in ("CGST", "SGST", "IGST"):
                        try:
                            gst += Decimal(strip(r.findtext("GSTRATE")))
                        except InvalidOperation:
                            pass
                warn = (["bad_quantity"] if bad else []) + (
                    ["mixed_heads"] if "IGST" in heads and heads & {"CGST", "SGST"} else [])
                stock[(f.file_id, n)] = (name, strip(el.findtext("BASEUNITS")) or "Pcs", qty, q2(rate),
                                         q2(gst), tuple(warn))
            else:
                mobile = next((strip(el.findtext(t)) for t in ("LEDGERMOBILE", "LEDMOBILE", "LEDGERPHONE", "MOBILE")
                               if strip(el.findtext(t))), "")
                addr = ", ".join(strip(a.text) for a in el.findall("ADDRESS.LIST/ADDRESS") if strip(a.text))
                gstin, bal = None, None
                if f.kind == "supplier_ledgers":
                    gstin = next((strip(el.findtext(t)) for t in ("PARTYGSTIN", "GSTIN") if strip(el.findtext(t))), "")
                    try:
                        bal = q2(abs(Decimal(strip(el.findtext("OPENINGBALANCE")))))
                    except InvalidOperation:
                        bal = Decimal("0.00")
                ledgers[(f.file_id, n)] = (f.kind, name, mobile, addr, gstin, bal)
    return stock, ledgers, errors


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_staging_equals_direct_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    stock, ledgers, errors = model(folder)
    got_stock = {(r.file_id, r.item_no): (r.name, r.unit, r.opening_stock, r.purchase_price, r.gst,
                                          tuple(r.warnings)) for r in J.parse_stock_items(spark, folder).collect()}
    assert got_stock == stock
    got_led = {(r.file_id, r.item_no): (r.kind, r.name, r.mobile, r.address, r.gst_number, r.opening_balance)
               for r in J.parse_ledgers(spark, folder).collect()}
    assert got_led == ledgers
    got_err = {r.file_id: r.error for r in J.import_file_errors(spark, folder).collect()}
    assert got_err == errors


def _files(spark, docs):
    # Made-up accounting uploads for the test.
    rows = [(f"f{i}", "t1", dt.datetime(2024, 1, 1 + i), kind, f"f{i}.xml", content)
            for i, (kind, content) in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["tally_files"])


def _ledger(name, mobile="", balance=""):
    return (f'<LEDGER NAME="{name}"><MOBILE>{mobile}</MOBILE>'
            f'<OPENINGBALANCE>{balance}</OPENINGBALANCE></LEDGER>')


def test_items_are_handed_on_after_few_documents():
    content = pa.array([f'<A><STOCKITEM NAME="n{i}"/></A>' for i in range(100)])
    parts = list(tally.xml_items.func(iter([(content, pa.array(["STOCKITEM"] * 100))])))
    assert max(map(len, parts)) <= tally.AT_ONCE
    assert [d["items"][0]["name"] for part in parts for d in part.to_pylist()] == [f"n{i}" for i in range(100)]


def test_items_of_long_documents_are_handed_on_one_by_one():
    long = [f'<A>{" " * tally.TEXT_AT_ONCE}<LEDGER NAME="n{i}"/></A>' for i in range(3)]
    parts = list(tally.xml_items.func(iter([(pa.array([*long, "<A/>", None]), pa.array(["LEDGER"] * 5))])))
    assert [[len(d["items"]) for d in part.to_pylist()] for part in parts] == [[1], [1], [1], [0, 0]]


def test_errors_are_handed_on_after_few_documents():
    content = pa.array(["<A>", "<A/>", None] * 20)  # cut off, without items, and missing
    parts = list(tally.xml_items.func(iter([(content, pa.array(["LEDGER"] * 60))])))
    assert max(map(len, parts)) <= tally.AT_ONCE
    assert [(d["malformed"], d["items"]) for part in parts for d in part.to_pylist()] == [(True, []), (False, []), (True, [])] * 20


@pytest.mark.parametrize("rows", [tally.file_errors, tally.stock_items, tally.ledgers])
def test_each_upload_is_parsed_once(spark, capsys, rows):
    rows(tally.parse_uploads(_files(spark, [(tally.SUPPLIER_KIND, "<A/>")]))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_ledgers_of_many_uploads_keep_their_file(spark):
    rows = [(f"f{i}", "t", dt.datetime(2024, 1, 1), tally.SUPPLIER_KIND, f'<A><LEDGER NAME="s{i}"><OPENINGBALANCE>{i}</OPENINGBALANCE></LEDGER></A>')
            for i in range(3 * tally.AT_ONCE + 1)]
    files = spark.createDataFrame(rows, "file_id string, tenant_id string, uploaded_at timestamp, kind string, content string").coalesce(1)
    got = {r.file_id: (r.name, r.opening_balance) for r in tally.ledgers(tally.parse_uploads(files)).collect()}
    assert got == {f"f{i}": (f"s{i}", i) for i in range(len(rows))}


def test_stock_merge_repeats_and_cut_off_file(spark):
    doc = ("<ENVELOPE><STOCKITEM NAME=\"Rice\"><OPENINGBALANCE>5 Kg</OPENINGBALANCE></STOCKITEM>"
           "<STOCKITEM NAME=\"New\"/><STOCKITEM NAME=\" rice \"><OPENINGBALANCE>7 Kg</OPENINGBALANCE></STOCKITEM>"
           "<STOCKITEM NAME=\"New\"/></ENVELOPE>")
    files = _files(spark, [("stock_items", doc), ("stock_items", doc[:60])])
    products = spark.createDataFrame([("p1", "t1", "RICE", None, None, None, "Kg", Decimal(1), Decimal(2),
                                       Decimal(0), Decimal(1), Decimal(0), Decimal(0), True)], SCHEMAS["products"])
    parsed = tally.parse_uploads(files)
    out = I.import_stock_items(tally.stock_items(parsed), products)
    got = sorted((r.item_no, r.action, r.product_id, r.minimum_stock) for r in out.collect())
    assert got == [(1, "updated", "p1", Decimal(5)), (2, "inserted", None, Decimal(5)),
                   (3, "updated", "p1", Decimal(5)), (4, "inserted", None, Decimal(5))]
    nxt = I.products_after_stock_import(products, out)
    stock = {r.name: r.opening_stock for r in nxt.where("id = 'p1'").collect()}
    assert stock == {"rice": Decimal("7.00")}
    assert nxt.count() == 3
    assert {r.file_id: r.error for r in tally.file_errors(parsed).collect()} == {"f1": "malformed"}


def test_opening_balance_added_once(spark):
    doc = "<E>" + _ledger("Om Traders", "99", "-500") + _ledger("om traders", "98", "700") + "</E>"
    files = _files(spark, [("supplier_ledgers", doc), ("supplier_ledgers", doc)])
    suppliers = spark.createDataFrame([("s1", "t1", "Om Traders", None, None, None, True)], SCHEMAS["suppliers"])
    purchases = spark.createDataFrame([], SCHEMAS["purchases"])
    out = I.import_supplier_ledgers(tally.ledgers(tally.parse_uploads(files)), suppliers, purchases)
    got = sorted((r.file_id, r.item_no, r.action, r.opening_balance_added) for r in out.collect())
    assert got == [("f0", 1, "updated", True), ("f0", 2, "updated", False),
                   ("f1", 1, "updated", False), ("f1", 2, "updated", False)]
    again = I.import_supplier_ledgers(tally.ledgers(tally.parse_uploads(files)), suppliers,
                                      I.opening_balance_purchases(out, "2024-12-31"))
    assert again.where("opening_balance_added").count() == 0


def test_customer_mobile_clash_in_order(spark):
    doc = "<E>" + _ledger("Asha", "111") + _ledger("Ravi", "222") + _ledger("Neha", "222") + "</E>"
    files = _files(spark, [("customer_ledgers", doc)])
    customers = spark.createDataFrame([("c1", "t1", "asha", "222", None, True)], SCHEMAS["customers"])
    out = I.import_customer_ledgers(tally.ledgers(tally.parse_uploads(files)), customers)
    got = sorted((r.item_no, r.action, r.customer_id) for r in out.collect())
    assert got == [(1, "updated", "c1"), (2, "inserted", None), (3, "error", None)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_import_summary_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    stock, ledgers, errors = model(folder)
    rows = {r.file_id: r for r in J.import_summary(spark, folder).collect()}
    files = pd.read_parquet(os.path.join(folder, "tally_files.parquet"))
    assert set(rows) == set(files.file_id)
    for fid, r in rows.items():
        if fid in errors:
            assert r.file_error == errors[fid] and r.total == 0
            continue
        named = sum(1 for k in list(stock) + list(ledgers) if k[0] == fid)
        assert r.imported + r.updated + r.errors - r.skipped == named
        assert r.total == named + r.skipped
        assert r.no_mobile == sum(1 for k, v in ledgers.items() if k[0] == fid and v[2] == "")


def test_next_master_tables_after_ledger_imports(spark):
    doc_s = "<E>" + _ledger("Om Traders", "99", "10") + _ledger("New Co", "98", "0") + "</E>"
    doc_c = "<E>" + _ledger("asha", " 111 ") + _ledger("Ravi", "") + "</E>"
    files = _files(spark, [("supplier_ledgers", doc_s), ("customer_ledgers", doc_c)])
    staged = tally.ledgers(tally.parse_uploads(files))
    suppliers = spark.createDataFrame([("s1", "t1", "om traders", "1", "a", "g", False)], SCHEMAS["suppliers"])
    out = I.import_supplier_ledgers(staged, suppliers, spark.createDataFrame([], SCHEMAS["purchases"]))
    nxt = {r.name: (r.mobile, r.is_active) for r in I.suppliers_after_ledger_import(suppliers, out).collect()}
    assert nxt == {"Om Traders": ("99", False), "New Co": ("98", True)}
    customers = spark.createDataFrame([("c1", "t1", "Asha", "222", None, True)], SCHEMAS["customers"])
    cout = I.import_customer_ledgers(staged, customers)
    cnxt = {r.name: r.mobile for r in I.customers_after_ledger_import(customers, cout, staged).collect()}
    assert cnxt == {"asha": "111", "Ravi": None}
