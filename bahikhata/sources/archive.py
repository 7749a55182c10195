"""Documents stored by month, so that new ones are added without rewriting the
rest and a dated report reads only its months.

Every table is a folder with one part per month and load. Storing a load again
replaces its rows in the months that it has, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS, table_path

#: The date that says under which month a document lies. Bill lines lie under the month of their bill.
DATES = {"bills": "bill_date", "purchases": "purchase_date", "supplier_payments": "payment_date", "expenses": "expense_date"}
ARCHIVED = [*DATES, "bill_lines"]
WHOLE = "whole"


def month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def add_documents(folder: str, load: str, documents: dict[str, DataFrame]) -> None:
    """Stores the rows of ``documents`` (by table name) under their months, as part of ``load``.

    Bill lines need ``bills`` beside them; without a bill of the same shop they
    lie under no month (null). Rows of one month spread over several files.
    """
    for name, rows in documents.items():
        if name == "bill_lines":
            months = documents["bills"].select("tenant_id", F.col("id").alias("sale_id"), month(F.col("bill_date")).alias("period"))
            periods = rows.join(months, ["tenant_id", "sale_id"], "left")
        else:
            periods = rows.withColumn("period", month(F.col(DATES[name])))
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        (periods.select(*columns, "period", F.lit(load).alias("load")).hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "load").parquet(table_path(folder, name)))


def read_documents(spark: SparkSession, folder: str, name: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """A table of the archive with each row's ``period``: whole, or only the months from ``first`` to ``last`` (``yyyy-MM``)."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("period", T.StringType()), T.StructField("load", T.StringType())])
    rows = spark.read.schema(schema).parquet(table_path(folder, name))
    if first is not None:
        rows = rows.where(F.col("period") >= first)
    if last is not None:
        rows = rows.where(F.col("period") <= last)
    return rows.drop("load")
