"""Purchase posting, bills, amendments and reversals on made-up requests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bahikhata.functions.money import purchase_line_total
from bahikhata.sources.tables import SCHEMAS

D = Decimal


def _masters(spark):
    suppliers = spark.createDataFrame([("s1", "t1", "S", None, None, None, False),
                                       ("s2", "t2", "Other", None, None, None, True)], SCHEMAS["suppliers"])
    products = spark.createDataFrame(
        [(pid, t, pid, None, None, None, "Pcs", D(50), D(60), D(18), D(2), D(1), D(0), True)
         for pid, t in (("a", "t1"), ("b", "t1"), ("x", "t2"))], SCHEMAS["products"])
    return suppliers, products


def test_purchase_totals_round_once(spark):
    lines = spark.createDataFrame([(D("99.61"), D("12.53"), D("1.50")), (D("1.00"), D("0.02"), D("0.25"))],
                                  "q decimal(12,2), p decimal(12,2), g decimal(5,2)")
    zero = F.lit(0).cast("decimal(12,2)")
    got = lines.select(purchase_line_total(F.col("q"), F.col("p"), zero, F.col("g"), zero).alias("t")).collect()
    assert [r.t for r in got] == [D("1266.83"), D("0.02")]
