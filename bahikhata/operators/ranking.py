"""Numbering rows within a group of any size.

Reports number each shop's rows in report order. A window over a whole shop
would put a chain that holds a large share of all rows into one task. So a
shop is cut along its order into buckets, such as days or leading characters:
rows are numbered within their bucket, and the rows of the buckets before it
are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bill numbers begin with BILL- and the time; this many characters reach to the minute.
BILL_MINUTE = 17


def number_rows(df: DataFrame, by: list[str], bucket: Column, order: list[Column], name: str = "position",
                descending: bool = False) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``by`` group following ``order``.

    ``bucket`` is a coarser form of the first key of ``order`` that never falls
    along the order (never rises, with ``descending``). ``order`` should end
    with a unique key, so that retried tasks agree. Group keys are never null.
    """
    cut = df.withColumn("_bucket", bucket)
    sizes = cut.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    along = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    earlier = Window.partitionBy(*by).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_bucket").alias("_start_bucket"),
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = cut.withColumn("_row", F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order)))
    same = F.col("_bucket").eqNullSafe(F.col("_start_bucket"))
    for c in by:
        same = same & (F.col(c) == F.col(f"_by_{c}"))
    return inside.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_row")).cast("int").alias(name))


def leading(column: str, characters: int = 3) -> Column:
    """Buckets of texts by how they begin; binary text order never leaves one and returns to it."""
    return F.substring(column, 1, characters)
