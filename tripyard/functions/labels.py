"""Lookup labels expressed as column expressions, folded into CASE by Catalyst."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip records and their names; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def vendor_name(col: Column, names: dict[int, str] = VENDOR_NAMES) -> Column:
    """Name of a vendor code, NULL for codes without one."""
    expr = None
    for code, name in names.items():
        expr = (F.when(col == code, F.lit(name)) if expr is None else expr.when(col == code, F.lit(name)))
    return expr


def fill_default(col: Column, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(col, F.lit(value))
