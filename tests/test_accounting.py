"""The trial balance against SQL, and what double entry promises."""

import pytest
from pyspark.sql import functions as F

from bahikhata.plans import accounting

from .conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_trial_balance_matches_sql_and_balances(spark, request, which):
    folder = request.getfixturevalue(which)
    books = accounting.trial_balance(spark, folder)
    assert_matches_sql(books, folder, accounting.TRIAL_BALANCE_SQL)
    months = books.groupBy("tenant_id", "period").agg(F.sum(F.col("debit") - F.col("credit")).alias("off"), F.sum("balance").alias("left"),
                                                      F.count("*").alias("accounts"))
    assert months.where("off <> 0 or left <> 0 or accounts <> 8").count() == 0 and months.count() > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_month_end_stock_value_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(accounting.month_end_stock_value(spark, folder), folder, accounting.MONTH_END_STOCK_VALUE_SQL)


def test_month_end_stock_counts_only_later_movements(spark):
    """Made-up sales before, in and after the months asked for; one has no quantity, one no bill."""
    from bahikhata.operators.accounting import month_end_stock_value

    def table(rows, columns):
        return spark.createDataFrame([[x if x is None else str(x) for x in r] for r in rows], [c.split()[0] for c in columns]).selectExpr(
            *[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in columns])

    days = ["2023-05-01", "2024-01-31", "2024-03-01", "2024-03-02", "2024-09-09"]
    bills = table([("t", i, day) for i, day in enumerate(days)], ["tenant_id string", "id string", "bill_date date"])
    lines = table([("t", i, "p", q) for i, q in enumerate([1, 2, 0.5, None, 4, 8])],
                  ["tenant_id string", "sale_id string", "product_id string", "quantity decimal(12,2)"])
    bought = table([("t", "b", "p", "2024-02-10", 3, 5)], ["tenant_id string", "id string", "product_id string", "purchase_date date",
                                                          "quantity decimal(12,2)", "purchase_price decimal(12,2)"])
    products = table([("t", "p", 10, 2), ("t", "unsold", 1, 1)], ["tenant_id string", "id string", "opening_stock decimal(12,2)",
                                                                 "purchase_price decimal(12,2)"])
    values = month_end_stock_value(table([("t",)], ["id string"]), products, lines, bills, bought, "2024-01-01", 3)
    assert [(r.period, float(r.value)) for r in values.orderBy("period").collect()] == [("2024-01", 24.0), ("2024-02", 73.5), ("2024-03", 71.0)]
