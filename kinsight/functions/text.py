"""Column expressions for parsing raw text lines without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else; \A and \z anchor at the true ends
# of the text (a plain $ would also match before a final line terminator).
ASCII_DIGITS = r"\A[0-9]+\z"

BYTE_ORDER_MARK = "\ufeff"


def strip_one_trailing_cr(text: Column) -> Column:
    """``text`` without one final carriage return, if it has one."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def strip_leading_bom(text: Column) -> Column:
    """``text`` without a byte order mark (U+FEFF) at its start."""
    return F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))).otherwise(text)


def tab_fields(text: Column) -> Column:
    """Split on tabs, keeping empty fields (also trailing ones)."""
    return F.split(text, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, null when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(position))


def is_ascii_digits(text: Column) -> Column:
    return text.rlike(ASCII_DIGITS)


def digits_to_bigint(text: Column) -> Column:
    """Value of a digit string (leading zeros allowed); null if it overflows 64 bits."""
    return text.try_cast("bigint")
