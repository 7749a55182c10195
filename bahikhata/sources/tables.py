"""Typed reads of the back-office tables.

Every table is read with its declared schema, never an inferred one. Money and
quantities are ``decimal(12,2)``, tax rates ``decimal(5,2)``, ids text and
timestamps UTC instants. A stored column whose type differs from the declared
one is an error: a float price must never slip into exact money sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)
S, B, D, TS = T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CART_LINE = _schema(
    ("line_no", T.IntegerType()), ("product_id", S), ("name", S), ("qty", MONEY),
    ("selling_price", MONEY), ("gst", RATE), ("discount_amt", MONEY))

SCHEMAS: dict[str, T.StructType] = {
    "tenants": _schema(
        ("id", S), ("shop_name", S), ("installation_id", S), ("is_demo", B),
        ("demo_reset_at", TS), ("created_at", TS), ("address", S), ("mobile", S),
        ("gst_number", S), ("footer_message", S), ("terms", S), ("barcode_disclaimer", S),
        ("feed_enabled", B), ("configured", B)),
    "subscriptions": _schema(
        ("id", S), ("tenant_id", S), ("plan", S), ("status", S),
        ("current_period_start", D), ("current_period_end", D),
        ("created_at", TS), ("updated_at", TS)),
    "products": _schema(
        ("id", S), ("tenant_id", S), ("name", S), ("barcode", S), ("category", S),
        ("brand", S), ("unit", S), ("purchase_price", MONEY), ("selling_price", MONEY),
        ("gst", RATE), ("opening_stock", MONEY), ("minimum_stock", MONEY),
        ("default_discount", MONEY), ("is_active", B)),
    "suppliers": _schema(
        ("id", S), ("tenant_id", S), ("name", S), ("mobile", S), ("address", S),
        ("gst_number", S), ("is_active", B)),
    "customers": _schema(
        ("id", S), ("tenant_id", S), ("name", S), ("mobile", S), ("address", S),
        ("is_active", B)),
    "bills": _schema(
        ("id", S), ("tenant_id", S), ("bill_number", S), ("bill_date", D),
        ("customer_name", S), ("customer_mobile", S), ("payment_mode", S),
        ("subtotal", MONEY), ("discount", MONEY), ("gst", MONEY), ("grand_total", MONEY),
        ("cash_amount", MONEY), ("upi_amount", MONEY)),
    "bill_lines": _schema(
        ("id", S), ("tenant_id", S), ("sale_id", S), ("product_id", S),
        ("quantity", MONEY), ("selling_price", MONEY), ("total", MONEY)),
    "purchases": _schema(
        ("id", S), ("tenant_id", S), ("purchase_date", D), ("supplier_id", S),
        ("product_id", S), ("quantity", MONEY), ("purchase_price", MONEY),
        ("discount", MONEY), ("gst", RATE), ("transport", MONEY), ("total_amount", MONEY),
        ("paid_amount", MONEY), ("bill_photo_path", S), ("bill_number", S)),
    "supplier_payments": _schema(
        ("id", S), ("tenant_id", S), ("purchase_id", S), ("supplier_id", S),
        ("payment_date", D), ("cash_amount", MONEY), ("upi_amount", MONEY),
        ("total_amount", MONEY)),
    "expenses": _schema(
        ("id", S), ("tenant_id", S), ("expense_date", D), ("expense_type", S),
        ("amount", MONEY), ("remarks", S)),
    "carts": _schema(
        ("request_id", S), ("tenant_id", S), ("seq", T.LongType()), ("ts", TS),
        ("received_at", TS), ("customer_name", S), ("customer_mobile", S),
        ("payment_mode", S), ("discount", MONEY), ("cash_amount", MONEY),
        ("upi_amount", MONEY), ("save_customer", B), ("lines", T.ArrayType(CART_LINE))),
    "tally_files": _schema(
        ("file_id", S), ("tenant_id", S), ("uploaded_at", TS), ("kind", S),
        ("file_name", S), ("content", S)),
}

# The back-office tables in the order reports list them.
TABLE_NAMES = list(SCHEMAS)

BILL_LINE = _schema(
    ("line_no", T.IntegerType()), ("product_id", S), ("quantity", MONEY), ("purchase_price", MONEY),
    ("discount", MONEY), ("gst", RATE), ("transport", MONEY))

# Requests that jobs post to the tables above.
SCHEMAS |= {
    "supplier_bills": _schema(
        ("request_id", S), ("tenant_id", S), ("entered_at", TS), ("supplier_id", S), ("bill_number", S),
        ("cash_amount", MONEY), ("upi_amount", MONEY), ("update_cost", B), ("lines", T.ArrayType(BILL_LINE))),
    "signups": _schema(("request_id", S), ("requested_at", TS), ("shop_name", S), ("license_code", S)),
}


class SchemaMismatch(ValueError):
    """A stored column has another type than the declared one."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        bf = {f.name: f.dataType for f in b.fields}
        return all(f.name in bf and _same_type(f.dataType, bf[f.name]) for f in a.fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.TimestampType) and isinstance(b, T.TimestampNTZType):
        return False
    return a == b


def check_stored_types(stored: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a stored column's type differs from the declared one.

    Columns absent from storage are allowed (they read as null, the way the
    schema grows); extra stored columns are ignored.
    """
    have = {f.name: f.dataType for f in stored.fields}
    bad = [f"{f.name}: stored {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
           for f in declared.fields
           if f.name in have and not _same_type(have[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{where}: " + "; ".join(bad))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


_VERIFIED: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    The stored types are checked once per path and process (the check reads
    only file metadata); the scan itself uses the declared schema so Parquet
    column pruning and filter pushdown apply.
    """
    declared = SCHEMAS[name]
    path = table_path(folder, name)
    if verify and path not in _VERIFIED:
        check_stored_types(spark.read.parquet(path).schema, declared, path)
        _VERIFIED.add(path)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy, cached access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Shape rows to a table's declared schema before they are stored.

    Columns come in declared order; a missing column is filled with its
    default (0 for money and rates, true for ``is_active``, null otherwise);
    decimals are cast to their declared scale, which rounds half up.
    """
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif f.name == "is_active":
            cols.append(F.lit(True).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a stored table after conforming them to its schema.

    Stored tables are never rewritten in place: jobs that change rows write
    the next version of a table to a new folder instead.
    """
    w = conform(df, name).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a new version of a table into ``folder``, which must not be a
    folder the job is reading from."""
    conform(df, name).write.mode("errorifexists").parquet(table_path(folder, name))
