"""Exact money arithmetic.

All amounts stay decimal from the scan to the result; rounding is half up to
two places, once, at the point the business rule rounds. Sums are cast to the
declared result width so an overflow fails loudly under ANSI mode instead of
silently turning into a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def dec(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


def nz(c: Column | str) -> Column:
    """Null counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def total(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Sum with nulls as zero and zero for no rows, at a fixed decimal width."""
    return dec(F.coalesce(F.sum(nz(c)), F.lit(0)), precision, scale)


def round2(c: Column) -> Column:
    """Round half up to two places."""
    return F.round(c, 2)


def sale_line_total(qty: Column, price: Column, unit_discount: Column) -> Column:
    """round(qty * max(price - unit discount, 0), 2); the discount is per unit."""
    return round2(nz(qty) * F.greatest(nz(price) - nz(unit_discount), F.lit(0)))


def purchase_line_total(qty: Column, price: Column, discount: Column, gst_pct: Column,
                        transport: Column) -> Column:
    """Purchase line: tax after the line discount, transport untaxed.

    taxable = max(qty * price - discount, 0);
    total = round(taxable + taxable * gst / 100 + transport, 2).
    Multiplying by 0.01 keeps the arithmetic decimal, and the rate's own
    width keeps every digit until the one rounding.
    """
    taxable = F.greatest(nz(qty) * nz(price) - nz(discount), F.lit(0))
    return round2(taxable + taxable * nz(gst_pct).cast("decimal(5,2)") * F.lit("0.01").cast("decimal(3,2)")
                  + nz(transport))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
