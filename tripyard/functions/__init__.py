"""Column functions: every one returns a native ``Column`` so no row passes through Python."""

from tripyard.functions.casts import lenient_int, money, strict_int
from tripyard.functions.keys import (
    SURROGATE_NULL,
    plain_number_text,
    row_fingerprint,
    surrogate_key,
    timestamp_text,
)
from tripyard.functions.labels import VENDOR_NAMES, fill_default, vendor_name
from tripyard.functions.timeparts import day_of, duration_minutes, month_of

__all__ = [
    "SURROGATE_NULL",
    "VENDOR_NAMES",
    "day_of",
    "duration_minutes",
    "fill_default",
    "lenient_int",
    "money",
    "month_of",
    "plain_number_text",
    "row_fingerprint",
    "strict_int",
    "surrogate_key",
    "timestamp_text",
    "vendor_name",
]
