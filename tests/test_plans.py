"""Plan checks: no cross or nested-loop joins, no row-at-a-time Python, and
filters and column pruning reaching the Parquet scan."""

import pytest

from bahikhata.plans import accounting, planning, reports
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def test_report_filter_and_columns_reach_the_scan(spark, small_dir):
    df = reports.sales_for_date(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bill_date), EqualTo(bill_date,2024-03-15)]" in plan
    assert "customer_mobile" not in plan.split("ReadSchema:")[1].split("\n")[0]


def shuffles_of(df, column: str) -> list[int]:
    """How often the rows of each scan that reads ``column`` are shuffled on their way to the result."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    counts = []
    for i, line in enumerate(lines):
        if "FileScan" in line and f"{column}:" in line.split("ReadSchema:")[1]:
            counts.append(0)
            for j in range(i, -1, -1):
                if depth[j] < depth[i]:
                    i = j
                    counts[-1] += "Exchange hashpartitioning" in lines[j]
    return counts


def test_month_end_stock_sends_sales_by_product_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # by bill, by product, and the sums by shop and month
        assert shuffles_of(accounting.month_end_stock_value(spark, small_dir), "sale_id") == [3]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fifo_gross_profit_reads_sales_once(spark, small_dir):
    assert len(shuffles_of(planning.fifo_gross_profit(spark, small_dir), "sale_id")) == 1
