"""Accounting XML uploads: stock item and ledger exports.

Shops upload the XML their accounting package exports. The ``tally_files``
table holds one row per upload with the whole document as text. Parsing a
document is per-file work, so one Arrow-batched helper turns each document
into the raw texts of its item elements (stock items or ledgers, at any
depth, in document order). Everything after that - trimming, number parsing,
defaults, warnings, matching and merging - is Spark expressions and joins.

A document that is not well-formed yields no items at all and is reported as
``malformed``; a well-formed one without items of its kind is ``no_items``.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..functions.text import nonblank_or_null, ustrip
from ..session import ship_package

STOCK_KIND = "stock_items"
SUPPLIER_KIND = "supplier_ledgers"
CUSTOMER_KIND = "customer_ledgers"
LEDGER_KINDS = [SUPPLIER_KIND, CUSTOMER_KIND]
# Element that holds one item in each kind of export.
ITEM_TAG = {STOCK_KIND: "STOCKITEM", SUPPLIER_KIND: "LEDGER", CUSTOMER_KIND: "LEDGER"}

# Child elements read from an item (the first direct child of that name).
CHILD_TAGS = ["BASEUNITS", "OPENINGBALANCE", "OPENINGRATE", "OPENINGVALUE", "LEDGERMOBILE", "LEDMOBILE",
              "LEDGERPHONE", "MOBILE", "PARTYGSTIN", "GSTIN"]
# Mobile number tags of a ledger, in the order they are tried.
MOBILE_TAGS = ["LEDGERMOBILE", "LEDMOBILE", "LEDGERPHONE", "MOBILE"]
# Tax id tags of a supplier ledger, in the order they are tried.
GSTIN_TAGS = ["PARTYGSTIN", "GSTIN"]
# Tax heads whose rates add up to an item's GST rate.
GST_HEADS = ["CGST", "SGST", "IGST"]

ELEMENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("children", T.StructType([T.StructField(t.lower(), T.StringType()) for t in CHILD_TAGS])),
    T.StructField("rates", T.ArrayType(T.StructType([T.StructField("head", T.StringType()),
                                                     T.StructField("rate", T.StringType())]))),
    T.StructField("addresses", T.ArrayType(T.StringType())),
])
PARSED = T.StructType([T.StructField("malformed", T.BooleanType()),
                       T.StructField("items", T.ArrayType(ELEMENT))])

# Documents whose items a task holds at a time, and characters of text after which it takes no more.
AT_ONCE, TEXT_AT_ONCE = 16, 1 << 18


def _elements(content: str | None, tag: str) -> dict:
    try:
        root = ET.fromstring(content or "")
    except ET.ParseError:
        return {"malformed": True, "items": []}
    items = []
    for el in root.iter(tag):
        items.append({
            "name": el.get("NAME"),
            "children": {t.lower(): el.findtext(t) for t in CHILD_TAGS},
            "rates": [{"head": r.findtext("GSTRATEDUTYHEAD"), "rate": r.findtext("GSTRATE")}
                      for r in el.iter("RATEDETAILS.LIST")],
            "addresses": [a.text for a in el.findall("ADDRESS.LIST/ADDRESS") if a.text is not None],
        })
    return {"malformed": False, "items": items}


@F.arrow_udf(PARSED)
def xml_items(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Raw item elements of each document (``content, tag``), handed on after every few documents.

    So a task holds the items of a few documents, or of one long one, however
    many a batch has.
    """
    kind = to_arrow_type(PARSED)
    for batch in batches:
        held, size = [], 0
        for content, tag in zip(*batch):
            text = content.as_py()
            held.append(_elements(text, tag.as_py()))
            size += len(text or "")
            if len(held) == AT_ONCE or size >= TEXT_AT_ONCE:
                yield pa.array(held, kind)
                held, size = [], 0
        if held:
            yield pa.array(held, kind)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Every upload with ``error`` (malformed, no_items or null) and its items.

    Spark repeats a deterministic function in every filter on its result, so
    parsing is declared otherwise: each upload is parsed once. Filters are not
    moved ahead of it then, so pass only the uploads that are needed.
    """
    ship_package(files.sparkSession)
    tag = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in ITEM_TAG.items()], F.lit("LEDGER"))
    p = files.select("file_id", "tenant_id", "uploaded_at", "kind",
                     xml_items.asNondeterministic()(F.col("content"), tag).alias("x"))
    error = F.when(F.col("x.malformed"), "malformed").when(F.size("x.items") == 0, "no_items")
    return p.select("file_id", "tenant_id", "uploaded_at", "kind", error.alias("error"),
                    F.col("x.items").alias("items"))


def file_errors(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("file_id", "tenant_id", "kind", "error")


def _items(parsed: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per item element of well-formed files of ``kinds``, numbered
    from 1 in document order, blank names included."""
    return parsed.where(F.col("error").isNull() & F.col("kind").isin(kinds)).select(
        "file_id", "tenant_id", "uploaded_at", "kind", F.posexplode("items").alias("pos", "it")).select(
        "file_id", "tenant_id", "uploaded_at", "kind", (F.col("pos") + 1).cast("int").alias("item_no"),
        ustrip(F.col("it.name")).alias("name"), "it")


def leading_number(text: Column) -> Column:
    """The leading run of digits, dots and minus signs of trimmed text.

    Returns a struct (value, bad): no run gives 0; a run that is not a
    number (``-``, ``1.2.3``) gives 0 and ``bad``. ``1,050 Pcs`` gives 1.
    """
    run = F.regexp_extract(F.coalesce(ustrip(text), F.lit("")), r"^[-0-9.]+", 0)
    parsed = run.try_cast("decimal(18,4)")
    bad = (run != "") & parsed.isNull()
    return F.struct(F.when(run == "", F.lit(0)).otherwise(F.coalesce(parsed, F.lit(0))).alias("value"),
                    bad.alias("bad"))


def stock_items(parsed: DataFrame) -> DataFrame:
    """Staging rows of stock item exports: one per named STOCKITEM."""
    it = _items(parsed, [STOCK_KIND]).where(F.col("name") != "")
    qty = leading_number(F.col("it.children.openingbalance"))
    rate = leading_number(F.substring_index(F.coalesce(ustrip(F.col("it.children.openingrate")), F.lit("")),
                                            "/", 1))
    value = ustrip(F.col("it.children.openingvalue")).try_cast("decimal(18,4)")
    heads = F.transform(F.col("it.rates"), lambda r: F.struct(
        F.upper(ustrip(r["head"])).alias("head"), ustrip(r["rate"]).try_cast("decimal(9,4)").alias("rate")))
    counted = F.filter(heads, lambda r: r["head"].isin(GST_HEADS) & r["rate"].isNotNull())
    gst = F.aggregate(counted, F.lit(0).cast("decimal(9,4)"), lambda acc, r: (acc + r["rate"]).cast("decimal(9,4)"))

    def has(h: str) -> Column:
        return F.exists(heads, lambda r: r["head"] == h)

    out = it.select(
        "file_id", "tenant_id", "uploaded_at", "item_no", "name",
        F.coalesce(nonblank_or_null(F.col("it.children.baseunits")), F.lit("Pcs")).alias("unit"),
        qty.alias("q"), rate.getField("value").alias("r"), value.alias("v"), gst.alias("g"),
        (has("IGST") & (has("CGST") | has("SGST"))).alias("mixed"))
    stock = F.round(F.col("q.value"), 2)
    fallback = F.when((F.col("r") == 0) & (stock != 0) & F.col("v").isNotNull(),
                      F.round(F.abs(F.col("v")) / stock, 2)).otherwise(F.col("r"))
    price = F.round(fallback, 2).cast("decimal(12,2)")
    warnings = F.array_compact(F.array(F.when(F.col("q.bad"), F.lit("bad_quantity")),
                                       F.when(F.col("mixed"), F.lit("mixed_heads"))))
    return out.select("file_id", "tenant_id", "item_no", "name", "unit",
                      stock.cast("decimal(12,2)").alias("opening_stock"), price.alias("purchase_price"),
                      price.alias("selling_price"), F.col("g").cast("decimal(5,2)").alias("gst"),
                      warnings.alias("warnings"), "uploaded_at")


def _first_nonblank(tags: list[str]) -> Column:
    return F.coalesce(*[nonblank_or_null(F.col(f"it.children.{t.lower()}")) for t in tags], F.lit(""))


def ledgers(parsed: DataFrame) -> DataFrame:
    """Staging rows of supplier and customer ledger exports: one per named LEDGER."""
    it = _items(parsed, LEDGER_KINDS).where(F.col("name") != "")
    supplier = F.col("kind") == SUPPLIER_KIND
    lines = F.filter(F.transform(F.col("it.addresses"), lambda a: ustrip(a)), lambda a: a != "")
    balance = F.coalesce(F.abs(ustrip(F.col("it.children.openingbalance")).try_cast("decimal(18,2)")),
                         F.lit(0))
    return it.select(
        "file_id", "tenant_id", "kind", "item_no", "name", _first_nonblank(MOBILE_TAGS).alias("mobile"),
        F.array_join(lines, ", ").alias("address"),
        F.when(supplier, _first_nonblank(GSTIN_TAGS)).alias("gst_number"),
        F.when(supplier, balance.cast("decimal(12,2)")).alias("opening_balance"), "uploaded_at")


def item_counts(parsed: DataFrame) -> DataFrame:
    """Per upload: item elements found and those with a blank name."""
    return parsed.select(
        "file_id", F.size("items").alias("total"),
        F.size(F.filter("items", lambda i: F.coalesce(ustrip(i["name"]), F.lit("")) == "")).alias("skipped"))
