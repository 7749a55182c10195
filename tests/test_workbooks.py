"""Product workbook import: loose headers, validation, defaults, barcode
merge, and the catalog export round trip."""

import io
import os
import re
import tempfile
import zipfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from bahikhata.operators import workbooks as W
from bahikhata.sources.tables import SCHEMAS
from bahikhata.sources.workbook import read_first_sheet, xlsx_bytes


def _uploads(spark, books):
    d = tempfile.mkdtemp(prefix="uploads-")
    for name, sheets in books.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(sheets if isinstance(sheets, bytes) else xlsx_bytes(sheets))
    files = spark.read.format("binaryFile").load(d)
    return files.withColumn("tenant_id", F.regexp_extract("path", r"/(t\d)[^/]*$", 1))


def test_loose_headers_defaults_and_errors(spark):
    # Made-up uploads: odd headers, a bad price, a blank name and a broken file.
    files = _uploads(spark, {
        "t1-a.xlsx": [("Sheet1", [[" NAME ", "Selling Price", "GST", "Barcode"],
                                  ["Tea", "x", "abc", "8901234567890.0"], ["nan", "5", "5", ""],
                                  ["Rice", "-4", "12", "  "]])],
        "t1-b.xlsx": [("Sheet1", [["Product", "price"], ["Tea", "5"]])],
        "t1-c.xlsx": b"not a workbook"})
    products = spark.createDataFrame([("p1", "t1", "Old Tea", "8901234567890", "c", "b", "Kg", D(1), D(2), D(18),
                                       D(3), D(4), D(7), False)], SCHEMAS["products"])
    out, nxt = W.import_products(W.workbook_rows(files), products)
    got = sorted((os.path.basename(r.path), r.row_no, r.action, r.reason) for r in out.collect())
    assert got == [("t1-a.xlsx", 2, "updated", None), ("t1-a.xlsx", 3, "error", "name_required"),
                   ("t1-a.xlsx", 4, "inserted", None), ("t1-b.xlsx", 2, "error", "no_name_column"),
                   ("t1-c.xlsx", 0, "error", "unreadable: BadZipFile")]
    rows = {r.name: r for r in nxt.collect()}
    tea = rows["Tea"]
    assert (tea.id, tea.selling_price, tea.gst, tea.minimum_stock, tea.unit, tea.category) == \
        ("p1", D("0.00"), D("5.00"), D("5.00"), "Pcs", "")
    assert (tea.default_discount, tea.is_active) == (D("7.00"), False)
    rice = rows["Rice"]
    assert (rice.selling_price, rice.gst, rice.barcode, rice.is_active) == (D("-4.00"), D("12.00"), None, True)


# Unicode White_Space characters.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


def _clean(code):
    code = (code or "").strip(WS)
    return code[:-2] if code.endswith(".0") and code[:-2].isdigit() else code


def test_first_sheet_and_its_row_numbers():
    """Made-up workbook: its sheets were reordered and an empty row was left out of the file."""
    data = xlsx_bytes([("Old", [["a"]]), ("New", [["name"], [], ["Tea"]])])
    moved = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(moved, "w") as new:
        for part in old.namelist():
            text = old.read(part).decode()
            text = text.replace('<row r="2"></row>', "")
            new.writestr(part, re.sub(r'(<sheet name="Old".*?/>)(<sheet name="New".*?/>)', r"\2\1", text))
    assert read_first_sheet(moved.getvalue()) == ("New", [["name"], [], ["Tea"]])
