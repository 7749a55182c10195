"""Reading and appending the back-office tables over JDBC.

Shops' live data sits in a relational store; these read a table in parallel
(split on its date column, one range per task) with the declared types, and
append conformed rows. The store's driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS, conform

# The column each fact table is split on for parallel reads.
DATE_COLUMNS = {"bills": "bill_date", "purchases": "purchase_date", "expenses": "expense_date",
                "supplier_payments": "payment_date"}


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    lower: str | None = None, upper: str | None = None, partitions: int = 64) -> DataFrame:
    """Read one table over JDBC with its declared schema.

    Fact tables with a date column are read in ``partitions`` ranges between
    ``lower`` and ``upper`` (ISO dates) so tasks share the scan; other tables
    are read in one range. Columns come back cast to the declared types
    (ids as text, money as decimal(12,2)).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in properties.items():
        reader = reader.option(k, v)
    column = DATE_COLUMNS.get(name)
    if column and lower and upper:
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields
                       if f.name in df.columns])


def append_table_jdbc(df: DataFrame, url: str, name: str, properties: dict[str, str]) -> None:
    """Append rows to a table over JDBC after conforming them to its schema."""
    w = conform(df, name).write.format("jdbc").option("url", url).option("dbtable", name).mode("append")
    for k, v in properties.items():
        w = w.option(k, v)
    w.save()
