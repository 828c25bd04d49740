"""Cell values of the wide-column store.

``integer`` cells hold a 4-byte big-endian signed integer; ``text`` cells hold
ASCII decimal digits.  Anything else decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_KEY = ("family", "row_key", "col_name")
TWO_POW_31 = 2147483648
TWO_POW_32 = 4294967296


def int32_big_endian(value="value") -> Column:
    """Signed big-endian int32 of a 4-byte binary, else null."""
    value = F.col(value) if isinstance(value, str) else value
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= TWO_POW_31, unsigned - TWO_POW_32).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed)


def ascii_decimal(value="value") -> Column:
    """Decimal integer of a binary made only of ASCII digits; null if not, or beyond bigint."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def decoded_int(col_name="col_name", value="value") -> Column:
    col_name = F.col(col_name) if isinstance(col_name, str) else col_name
    return (F.when(col_name == "integer", int32_big_endian(value))
             .when(col_name == "text", ascii_decimal(value)))


def is_bad_integer(col_name="col_name", value="value") -> Column:
    """An ``integer`` cell whose value is null or not exactly 4 bytes."""
    col_name = F.col(col_name) if isinstance(col_name, str) else col_name
    value = F.col(value) if isinstance(value, str) else value
    return (col_name == "integer") & (value.isNull() | (F.octet_length(value) != 4))


def int32_to_binary(v) -> Column:
    """4-byte big-endian encoding of an int column (for writing integer cells)."""
    v = F.col(v) if isinstance(v, str) else v
    return F.unhex(F.lpad(F.hex(v.cast("bigint").bitwiseAND(TWO_POW_32 - 1)), 8, "0"))
