"""Row fingerprints and surrogate keys, computed as native column expressions.

``row_fingerprint`` is the landing tables' merge key: the MD5 of seven raw
values written as text and concatenated without a separator (so it ignores
tips and totals, and location pairs such as (1, 23) and (12, 3) hash alike).
Numbers are written in plain decimal with a trailing ``.0`` dropped, which is
how the warehouse that first computed these keys prints doubles.

``surrogate_key`` is the trip fact's ``trip_id``: the MD5 of the values joined
by ``-`` with NULL written as a sentinel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for NULL inside the surrogate key, so existing trip ids keep their values.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def timestamp_text(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a zone-less timestamp, independent of the session zone."""
    return F.substring(col.cast(T.TimestampNTZType()).cast("string"), 1, 19)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without_exponent(text: Column) -> Column:
    """A number's text with an exponent, such as 5.0E-4, as plain decimal text."""
    printed = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1)
    mantissa = printed
    for places in (15, 14):
        shorter = F.regexp_replace(F.round(printed.try_cast("decimal(20,18)"), places).cast("string"), "0+$", "")
        same = F.concat(shorter, F.lit("E"), exponent).try_cast("double") == text.try_cast("double")
        mantissa = F.when((F.length(printed) > places + 2) & same, shorter).otherwise(mantissa)

    def shifted(mantissa: Column) -> Column:
        sign = F.when(F.startswith(mantissa, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
        unsigned = F.regexp_replace(mantissa, "-", "")
        digits = F.regexp_replace(unsigned, r"\.", "")
        point = F.instr(unsigned, ".") - 1 + exponent.try_cast("int")
        n = F.length(digits)
        return F.concat(
            sign,
            F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))),
        )

    return F.regexp_replace(F.regexp_replace(_bound(mantissa, shifted), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def plain_number_text(col: Column) -> Column:
    """Shortest decimal text of a double without an exponent, trailing '.0' dropped.

    Spark prints the shortest text that round-trips, so without an exponent the
    only zero to drop is a final '.0' (10.0 gives 10). With an exponent (1.0E7,
    5.0E-4) the digits are shifted into place and trailing fractional zeros
    removed, giving 10000000 and 0.0005. Some runtimes print a digit too many
    there (1.9999999999999998E23 for 2e23): the shorter text is taken if it
    reads back as the same number. Few numbers have an exponent, and their
    longer expression stays out of the code compiled for all rows, which must
    not exceed 64 KB per method.
    """
    text = col.cast("double").cast("string")
    without_point_zero = F.regexp_replace(text, r"\.0$", "")
    return F.when(F.contains(text, F.lit("E")), _bound(text, _without_exponent)).otherwise(without_point_zero)


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Text of a raw value as the fingerprint writes it."""
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return plain_number_text(col)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(col)
    return col.cast("string")


def row_fingerprint(cols: list[Column], types: list[T.DataType]) -> Column:
    """Lower-case hex MD5 of the values' texts, NULL as '', no separator."""
    parts = [F.coalesce(value_text(c, t), F.lit("")) for c, t in zip(cols, types)]
    return F.md5(F.concat(*parts))


def surrogate_key(cols: list[Column], null_token: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', NULL as ``null_token``."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(c.cast("string"), F.lit(null_token)))
    return F.md5(F.concat_ws("-", *parts))
