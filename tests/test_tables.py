"""Typed reads: a stored column of another type is refused."""

import os
import tempfile

import pandas as pd
import pytest

from bahikhata.sources.tables import SchemaMismatch, read_table


def test_float_money_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    # Made-up expenses stored with a floating-point amount.
    pd.DataFrame({"id": ["e1"], "tenant_id": ["t1"], "expense_date": [pd.Timestamp("2024-01-01").date()],
                  "expense_type": ["Rent"], "amount": [10.5], "remarks": [None]}).to_parquet(
        os.path.join(folder, "expenses.parquet"))
    with pytest.raises(SchemaMismatch, match="amount"):
        read_table(spark, folder, "expenses")


def test_declared_schema_reads_missing_columns_as_null(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    pd.DataFrame({"id": ["e1"], "tenant_id": ["t1"]}).to_parquet(os.path.join(folder, "expenses.parquet"))
    rows = read_table(spark, folder, "expenses").collect()
    assert rows[0].amount is None and rows[0].id == "e1"


def test_append_conforms_and_rounds(spark):
    import datetime as dt
    from decimal import Decimal

    from bahikhata.sources.tables import append_table, read_table
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([("x1", "t1", dt.date(2024, 1, 1), "Tea", Decimal("10.005"))],
                                 "id string, tenant_id string, expense_date date, expense_type string, "
                                 "amount decimal(12,3)")
    append_table(rows, folder, "expenses")
    append_table(rows, folder, "expenses")
    got = read_table(spark, folder, "expenses").collect()
    assert len(got) == 2 and got[0].amount == Decimal("10.01") and got[0].remarks is None
