"""Casts used by staging.

``lenient_int`` turns anything that is not a whole number into NULL;
``strict_int`` fails the job on such a value whatever the session's ANSI
setting is, so a bad feed never loads silently. Money and distances become
``decimal(18,3)`` so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schemas import MONEY

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def lenient_int(col: Column) -> Column:
    """Optionally signed whole number after trimming white space; anything else becomes NULL."""
    text = F.btrim(col.cast("string"), F.lit(" \t\n\r\f\v"))
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))


def strict_int(col: Column, name: str = "value") -> Column:
    """Integer cast that raises on a non-NULL value that is not an integer."""
    converted = col.try_cast("int")
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot cast {name} to int: "), col.cast("string"))),
    ).otherwise(converted)


def money(col: Column) -> Column:
    """Exact three-place decimal of a money or distance value (1.55 stays 1.550)."""
    return col.cast(MONEY)
