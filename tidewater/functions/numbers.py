"""Exact text-to-number rules shared by typing, rescue and inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus followed by ASCII digits and nothing else (no blanks, signs or separators).
INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal number: optional minus, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

INTEGER_TYPES = ("int", "bigint", "smallint", "tinyint")


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_or_null(text: Column | str, type_name: str = "int") -> Column:
    """The integer the text spells, or null when it is not digits or overflows ``type_name``."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def decimal_or_null(text: Column | str) -> Column:
    """The double a plain decimal text spells, or null."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def typed_or_null(text: Column | str, type_name: str) -> Column:
    """Apply the exact rule for ``type_name``; text columns pass through unchanged."""
    if type_name in INTEGER_TYPES:
        return integer_or_null(text, type_name)
    if type_name == "double":
        return decimal_or_null(text)
    if type_name == "string":
        return as_column(text)
    raise ValueError(f"no exact text rule for type {type_name!r}")


def fits(text: Column | str, type_name: str) -> Column:
    """True when the text is null or converts exactly to ``type_name``."""
    text = as_column(text)
    return text.isNull() | typed_or_null(text, type_name).isNotNull()
