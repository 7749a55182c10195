"""Lookup, catalog, shop and data-quality jobs against their SQL statements."""

import pytest

from bahikhata.plans import quality as Q

from .conftest import assert_matches_sql

NAMES = ["table_scan", "barcode_clean", "duplicate_barcodes", "backfill_barcodes", "import_match_index",
         "name_resolve", "constraint_check", "payment_reconciliation", "bill_reconciliation",
         "purchase_bill_totals", "payment_allocation", "ownership_check", "expense_type_variants",
         "purchase_lookup", "latest_subscription", "subscription_status", "tenant_profile", "tax_rate_check"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(Q, name)
    sql = getattr(Q, name.upper() + "_SQL")
    assert_matches_sql(job(spark, folder), folder, sql)
